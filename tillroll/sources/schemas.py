"""Declared schemas of the retailer's fourteen tables.

Money is ``decimal(19,4)``; timestamps carry no zone (``timestamp_ntz``). Loading checks
every table against these declarations and fails on a missing column or another type,
instead of silently coercing.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

ADDRESS = (
    "struct<address_id:bigint,address_type:string,address_line1:string,city:string,"
    "state_province:string,country_region:string,postal_code:string>"
)

DDL = {
    "products": (
        "product_id bigint, product_number string, name string, color string, size string, "
        "list_price decimal(19,4), standard_cost decimal(19,4), subcategory_id int, subcategory string, "
        "category string, sell_start_date timestamp_ntz, sell_end_date timestamp_ntz, "
        "discontinued_date timestamp_ntz, safety_stock_level int, reorder_point int, units_in_stock int, "
        "vendors array<struct<vendor_id:bigint,vendor_name:string,lead_days:int>>, modified_at timestamp_ntz"
    ),
    "inventory": (
        "product_id bigint, location_id int, shelf string, bin int, quantity int, modified_at timestamp_ntz"
    ),
    "staff": (
        "employee_id bigint, first_name string, last_name string, job_title string, org_node string, "
        "hire_date date, is_sales_person boolean, current_flag boolean"
    ),
    "electives": "subject_id string, subject_name string, max_seats int, remaining_seats int",
    "buyers": (
        "customer_id bigint, account_number string, person_id bigint, first_name string, last_name string, "
        "store_id bigint, store_name string, "
        "phones array<struct<phone_type:string,phone_number:string>>, "
        f"addresses array<{ADDRESS}>, modified_at timestamp_ntz"
    ),
    "order_headers": (
        "sales_order_id bigint, order_date timestamp_ntz, due_date timestamp_ntz, ship_date timestamp_ntz, "
        "status tinyint, online_order boolean, customer_id bigint, sales_person_id bigint, "
        f"ship_to {ADDRESS}, ship_method string, carrier_tracking_number string, tax_amt decimal(19,4), "
        "freight decimal(19,4), total_due decimal(19,4), comment string, modified_at timestamp_ntz"
    ),
    "order_lines": (
        "line_id bigint, sales_order_id bigint, product_id bigint, order_qty int, unit_price decimal(19,4), "
        "unit_price_discount decimal(19,4), special_offer_id int, modified_at timestamp_ntz"
    ),
    "line_requests": (
        "request_id bigint, requested_at timestamp_ntz, action string, sales_order_id bigint, product_id bigint, "
        "quantity int, unit_price decimal(19,4), discount decimal(5,2)"
    ),
    "pupils": (
        "student_id bigint, student_name string, gpa double, branch string, section string, enrolled_on date"
    ),
    "choices": "student_id bigint, subject_id string, preference int, submitted_at timestamp_ntz",
    "allotments": "student_id bigint, subject_id string, is_valid boolean",
    "allotment_requests": "request_id bigint, student_id bigint, subject_id string, requested_at timestamp_ntz",
    "principals": "principal_id bigint, name string, principal_type string",
    "role_members": "role_principal_id bigint, member_principal_id bigint",
}

TABLES = tuple(DDL)


def schema_of(name: str) -> StructType:
    """The declared schema of a table, as a StructType."""
    return StructType.fromDDL(DDL[name])
