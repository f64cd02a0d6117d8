"""Encode and decode texts with a SentencePiece BPE model, many words at a time.

Texts are cut where no merge can reach. The distinct pieces of text that a task hasn't seen
yet are encoded together: their symbols lie in flat arrays, and each round merges the best
pair of every word at once, until no pair is left.
"""

from __future__ import annotations

import bisect
import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import text_parts
from tillroll.session import bound_batches

SPACE = "▁"
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
NONE = np.iinfo(np.int64).max
LONG_WORD, DECODED = 500, 200


def _lowest_ahead(ranks: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every value and the ``width`` - 1 after it."""
    low, done = ranks.copy(), 1
    while done < width:
        step = min(done, width - done)
        low[:-step] = np.minimum(low[:-step], low[step:])
        done += step
    return low


class BpeModel:
    """Merge tables of a SentencePiece BPE model without text normalisation.

    Symbols are piece ids; a character outside the vocabulary is ``size`` plus its code point.
    """

    def __init__(self, model_file: str):
        self.processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
        p, self.size = self.processor, self.processor.get_piece_size()
        self.end_id = p.eos_id()
        plain = {p.id_to_piece(i): i for i in range(self.size)
                 if not (p.is_control(i) or p.is_byte(i) or p.is_unknown(i) or p.is_unused(i))}
        self.bytes = {int(p.id_to_piece(i)[1:-1], 16): i for i in range(self.size) if p.is_byte(i)}
        ranks = np.unique([-p.get_score(i) for i in range(self.size)], return_inverse=True)[1]
        self.chars = {c: i for c, i in plain.items() if len(c) == 1}
        joined = "".join(x for x in plain if len(x) > 1)
        # Characters that stand in no longer piece end a word: merges never cross them.
        breaks = "".join(re.escape(c) for c in "\n\t\r" if c not in joined)
        if any(SPACE in piece.lstrip(SPACE) for piece in plain):
            raise ValueError("a piece holds a space behind other characters; words can't be encoded apart")
        body = f"[^{SPACE}{breaks}]+"
        if not any(re.search(f"[{LATIN}][^{LATIN}]", piece) for piece in plain):
            # No piece goes on after its letters, so a word ends there, too.
            body = f"(?:[^{LATIN}{SPACE}{breaks}]*[{LATIN}]+|[^{LATIN}{SPACE}{breaks}]+)"
        self.words = re.compile(f"{SPACE}*{body}|{SPACE}+|[{breaks}]")
        pairs: dict[tuple[int, int], int] = {}
        lasting = np.ones(self.size, bool)
        for piece, i in plain.items():
            for at in range(1, len(piece)):
                left, right = self._symbol(piece[:at], plain), self._symbol(piece[at:], plain)
                if left is not None and right is not None:
                    pairs[left, right] = i
                for part in (left, right):
                    if part is not None and part < self.size and ranks[i] <= ranks[part]:
                        lasting[part] = False
        keys = np.array([(a << 32) | b for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], NONE)
        self.merged = np.append(np.fromiter(pairs.values(), np.int64, len(pairs))[order], 0)
        self.ranks = ranks.astype(np.int64)
        # After a lasting merge no new pair ranks before the same merge elsewhere in the word.
        self.lasting = lasting
        self.reach = max(map(len, plain))

    def _symbol(self, piece: str, plain: dict[str, int]) -> int | None:
        return plain.get(piece, self.size + ord(piece) if len(piece) == 1 else None)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of each pair of symbols; rank NONE if they don't merge."""
        wanted = (left << 32) | right
        at = np.searchsorted(self.keys, wanted)
        merged = self.merged[at]
        return np.where(self.keys[at] == wanted, self.ranks[merged], NONE), merged

    def encode_words(self, words: list[str], long: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words (none empty) in a row, and how many each has, by rounds of merges.

        With ``long``, a round merges the best pairs of all stretches of a word, not of the whole
        word only. That takes fewer, slower rounds, so it pays for words of many symbols.
        """
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        kinds, back = np.unique(points, return_inverse=True)
        symbols = np.array([self.chars.get(chr(c), self.size + c) for c in kinds], np.int64)[back]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done_symbols, done_words = [], []
        ranks, merged = self._ranked(symbols, word)
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff(np.append(starts, len(word)))
            best = np.minimum.reduceat(ranks, starts)
            open_ = np.repeat(best < NONE, lengths)
            if not open_.all():
                done_symbols.append(symbols[~open_])
                done_words.append(word[~open_])
                symbols, word, ranks, merged = (x[open_] for x in (symbols, word, ranks, merged))
                best, lengths = best[best < NONE], lengths[best < NONE]
                if not len(symbols):
                    break
            at = self._best_nearby(ranks, merged) if long else self._best_in_word(ranks, merged, word, np.repeat(best, lengths))
            symbols[at] = merged[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            stale = np.zeros(len(symbols), bool)
            stale[at] = True
            before = at[at > 0] - 1
            stale[before] = True
            stale[before[~keep[before]] - 1] = True
            symbols, word, ranks, merged, stale = (x[keep] for x in (symbols, word, ranks, merged, stale))
            self._rank_again(symbols, word, ranks, merged, np.flatnonzero(stale))
        symbols, word = np.concatenate([*done_symbols, symbols]), np.concatenate([*done_words, word])
        order = np.argsort(word, kind="stable")
        symbols, word = symbols[order], word[order]
        if (symbols >= self.size).any():
            spelled = [self._bytes(s) if s >= self.size else [s] for s in symbols.tolist()]
            word = np.repeat(word, [len(s) for s in spelled])
            symbols = np.array([x for s in spelled for x in s])
        return symbols, np.bincount(word, minlength=len(words))

    def _best_in_word(self, ranks: np.ndarray, merged: np.ndarray, word: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Places of the pairs to merge at once: the best one of each word, where it stands first or lasts."""
        at = np.flatnonzero(ranks == best)
        first = np.diff(word[at], prepend=-1) != 0
        lasting = self.lasting[merged[at]]
        # In a chain of overlapping pairs every second one merges, from the left.
        chain = np.flatnonzero(first | (np.diff(at, prepend=-2) != 1))
        place = np.arange(len(at)) - np.repeat(chain, np.diff(np.append(chain, len(at))))
        whole = np.logical_and.reduceat(lasting, np.flatnonzero(first))
        whole = np.repeat(whole, np.diff(np.append(np.flatnonzero(first), len(at))))
        return at[first | (whole & (place % 2 == 0))]

    def _best_nearby(self, ranks: np.ndarray, merged: np.ndarray) -> np.ndarray:
        """Places of the pairs that rank first as far around them as other merges could matter.

        Better pairs further away can't touch such a pair: a symbol that grows towards it ends
        after ``reach`` characters. A merge that may be followed by a better one needs three
        times that distance, and no equal pair before it.
        """
        near, far = _lowest_ahead(ranks, self.reach + 1), _lowest_ahead(ranks, 3 * self.reach + 1)
        behind, far_behind = (_lowest_ahead(ranks[::-1], n)[::-1] for n in (self.reach + 1, 3 * self.reach + 1))
        some = ranks < NONE
        lasting = some & (ranks <= near) & (ranks <= behind) & self.lasting[merged]
        single = some & (ranks <= far) & (ranks < np.append(NONE, far_behind[:-1])) & ~lasting
        # Of a chain of overlapping equal pairs every second one merges, counted from its true start.
        at = np.flatnonzero(lasting)
        chain = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        sizes = np.diff(np.append(chain, len(at)))
        whole = (at[chain] == 0) | (ranks[at[chain] - 1] != ranks[at[chain]])
        place = np.arange(len(at)) - np.repeat(chain, sizes)
        return np.union1d(at[np.repeat(whole, sizes) & (place % 2 == 0)], np.flatnonzero(single))

    def _ranked(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ranks, merged = np.full(len(symbols), NONE), np.zeros(len(symbols), np.int64)
        self._rank_again(symbols, word, ranks, merged, np.arange(len(symbols)))
        return ranks, merged

    def _rank_again(self, symbols, word, ranks, merged, at) -> None:
        ranks[at] = NONE
        at = at[at < len(symbols) - 1]
        at = at[word[at] == word[at + 1]]
        ranks[at], merged[at] = self._pairs(symbols[at], symbols[at + 1])

    def _bytes(self, symbol: int) -> list[int]:
        if not self.bytes:
            return [self.processor.unk_id()]
        return [self.bytes[b] for b in chr(symbol - self.size).encode("utf-8", "surrogatepass")]


class Encoder:
    """Encodes texts word by word and remembers about ``max_words`` distinct words."""

    def __init__(self, model: BpeModel, max_words: int = 250_000):
        self.model, self.max_words = model, max_words
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.starts, self.counts, self.ids = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int32)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each closed by an end id, and how many each has."""
        words, sizes = [], []
        for text in texts:
            found = self.model.words.findall(SPACE + text.replace(" ", SPACE)) if text else []
            words += found
            sizes.append(len(found))
        if len(self.numbers) > self.max_words:
            self._forget()
        self._learn(list(set(words).difference(self.numbers)))
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        counts = self.counts[numbers]
        ends = np.cumsum(counts)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.arange(total) + np.repeat(self.starts[numbers] - ends + counts, counts)]
        stops = np.concatenate([[0], ends])[np.cumsum(sizes, dtype=np.int64)]
        return np.insert(ids, stops, self.model.end_id), np.diff(stops, prepend=0) + 1

    def _learn(self, words: list[str]) -> None:
        if not words:
            return
        words.sort(key=len)
        long = bisect.bisect(words, LONG_WORD, key=len)
        parts = [self.model.encode_words(words[at:min(at + 20_000, long)]) for at in range(0, long, 20_000)]
        parts += [self.model.encode_words([word], long=True) for word in words[long:]]
        counts = np.concatenate([c for _, c in parts])
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
        self.counts = np.concatenate([self.counts, counts])
        self.ids = np.concatenate([self.ids, *[ids for ids, _ in parts]]).astype(np.int32)
        self.numbers.update(zip(words, range(len(self.numbers), len(self.numbers) + len(words))))


class Decoder:
    """Turns ids back into text: pieces in a row, without the space that encoding puts first."""

    def __init__(self, model_file: str):
        p = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.pieces = [b"" if p.is_control(i) else bytes([int(p.id_to_piece(i)[1:-1], 16)]) if p.is_byte(i)
                       else " \u2047 ".encode() if p.is_unknown(i) else p.id_to_piece(i).replace(SPACE, " ").encode()
                       for i in range(p.get_piece_size())]

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@functools.cache
def _model(model_file: str) -> BpeModel:
    return BpeModel(model_file)


@functools.cache
def _decoder(model_file: str) -> Decoder:
    return Decoder(model_file)


def _coded(encoder: Encoder, texts: pa.Array) -> pa.ListArray:
    done = [encoder.encode(part) for part in text_parts(texts, 1 << 18)]
    offsets = np.concatenate([[0], *[counts for _, counts in done]]).cumsum().astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *[ids for ids, _ in done]]))


def _decoded(decoder: Decoder, rows: pa.Array) -> pa.Array:
    parts = [pa.array([decoder.decode(row.values.to_pylist() if row.is_valid else []) for row in rows[at:at + DECODED]], pa.string())
             for at in range(0, len(rows), DECODED)]
    return pa.concat_arrays([pa.array([], pa.string()), *parts])


def encode(text: Column, model_file: str) -> Column:
    """Token ids (array<int>) of a text, as the model's own library gives them, with an end id.

    ``model_file`` is a SentencePiece BPE model at a path that every executor can open. A null
    or empty text gives the end id alone.
    """
    bound_batches(SparkSession.active())

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Only the model outlives a task: remembered words would take memory from later steps.
        encoder = Encoder(_model(model_file))
        for texts in batches:
            yield _coded(encoder, texts)

    return ids_of(text)


def decode(ids: Column, model_file: str) -> Column:
    """Text of an array of token ids. Null or no ids give an empty text; control ids are silent."""
    bound_batches(SparkSession.active())

    @F.arrow_udf("string")
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _decoder(model_file)
        for rows in batches:
            yield _decoded(decoder, rows)

    return text_of(ids)


def encode_and_decode(text: Column, model_file: str) -> Column:
    """Struct column (ids, text): the token ids of a text and the text that they decode to.

    The same as ``encode`` and then ``decode``, but each text passes through one Python process, not two.
    """
    bound_batches(SparkSession.active())

    @F.arrow_udf("ids array<int>, text string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = Encoder(_model(model_file)), _decoder(model_file)
        for texts in batches:
            ids = _coded(encoder, texts)
            yield pa.StructArray.from_arrays([ids, _decoded(decoder, ids)], ["ids", "text"])

    return both(text)
