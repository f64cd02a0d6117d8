"""Words far longer than any piece get the library's ids, in few rounds of merges."""

import gc
import os
import random
import string
import time

import pandas as pd
from pyspark.sql import functions as F

from tillroll.llm.sentencepiece_codec import LONG_WORD, BpeModel, Encoder, encode

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def test_long_words_equal_the_library():
    rnd, model = random.Random(8), BpeModel(MODEL)
    letters = ["a", "ab", "aab", "the", "etaoinshr", "0123456789", "=-_", "äöüß", string.ascii_letters]
    words = ["".join(rnd.choice(kind) for _ in range(rnd.randint(LONG_WORD - 20, 4 * LONG_WORD))) for kind in letters for _ in range(12)]
    pieces = [p for i in range(300, 20_000) if (p := model.processor.id_to_piece(i)).isalpha()]
    words += ["".join(rnd.choice(pieces) for _ in range(400)) for _ in range(40)]
    for word in words:
        assert Encoder(model).encode([word])[0].tolist() == model.processor.encode(word, add_eos=True)


def test_time_grows_with_the_word():
    """300,000 letters took minutes when every round merged one pair only."""
    word = "".join(random.Random(9).choices(string.ascii_lowercase, k=300_000))
    model, start = BpeModel(MODEL), time.process_time()
    ids = Encoder(model).encode([word])[0].tolist()
    assert time.process_time() - start < 30
    assert ids == model.processor.encode(word, add_eos=True)


def test_no_words_are_remembered_after_a_task(spark):
    texts = spark.range(0, 40, 1, 4).select(F.col("id").cast("string").alias("text"))
    assert len(texts.select(encode(F.col("text"), MODEL)).collect()) == 40

    def encoders(batches):
        list(batches)
        yield pd.DataFrame({"n": [sum(type(x).__name__ == "Encoder" for x in gc.get_objects())]})

    assert {r["n"] for r in texts.mapInPandas(encoders, "n long").collect()} == {0}
