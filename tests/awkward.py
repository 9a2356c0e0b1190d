"""A small synthetic test dataset with many edge cases."""

import json
import math
import random
from datetime import date, datetime, timedelta

BATCHES = (-3, 1, 2, 5, 2**40)
HOT_USER, HOT_PRODUCT, GIANT_ORDER = 7, 1, 2**62

NAMES = (
    None,
    "",
    " ",
    "null",
    "NULL",
    " Tea ",
    "tea",
    "TEA\t",
    'Café, "Extra"',
    "back\\slash\\",
    '"',
    "two\nlines",
    "#1",
    "\N{FULLWIDTH LATIN SMALL LETTER Z}",
    "\N{GREEN APPLE}",
)
VALID_KEYS = ("1", "2", "3", " 2 ", "+3", "001", "\t1\n")
INVALID_KEYS = (
    None,
    "",
    "1.0",
    "1e0",
    "x",
    "2147483648",
    "-1",
    "900",
    "\N{ARABIC-INDIC DIGIT ONE}",
)
GAPS = (None, 0.0, 1.0, 2.5, 7.0, 30.0, 365.0, 365.5, -1.0)

# CSV records for one small batch.
SAMPLE_CSV_LINES = {
    "aisles": ["1, Tea "],
    "departments": ["1,Drinks"],
    "products": ['10,"Green, ""Fine""",1,1', "11,Broken,x,1"],
    "orders": ["100,7,prior,1,0,9,"],
    "order_products": ["100,10,1,0", "100,11,2,0", "101,10,1,1"],
}


def make_edge_case_tables(seed: int = 5) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def with_batch_metadata(*values):
        batch_id = choice(BATCHES)
        return (
            *values,
            date(2025, 1, 1 + BATCHES.index(batch_id) + choice((0, 0, 9))),
            batch_id,
        )

    def make_key():
        return choice(VALID_KEYS if rng.random() < 0.85 else INVALID_KEYS)

    def make_order(order_id):
        user_id = choice((HOT_USER, HOT_USER, None, -5, *range(10, 14)))
        eval_set = choice(("prior",) * 6 + ("train", "test", "PRIOR", None))
        order_number = choice((None, -1, 0, 2**31 - 1, *range(1, 9)))
        dow_and_hour = choice((None, -1, 0, 3, 6, 7)), choice((None, 0, 9, 23, 24))
        return with_batch_metadata(
            order_id, user_id, eval_set, order_number, *dow_and_hour, choice(GAPS)
        )

    def make_line(order_id, product_id):
        return with_batch_metadata(
            order_id, product_id, choice((None, -1, 1, 2)), choice((None, 0, 1, 1, 2))
        )

    orders = [make_order(choice((None, *range(130)))) for _ in range(330)] + [
        make_order(GIANT_ORDER)
    ]
    # Duplicates that differ only in days_since_prior_order, where any number must outrank null.
    orders += [(*row[:6], choice(GAPS), *row[7:]) for row in orders[:120]]
    skewed_product_ids = (HOT_PRODUCT,) * 12 + (2, 3, 10) * 4 + (None, -4, *range(30))
    lines = [
        make_line(choice((None, *range(140))), choice(skewed_product_ids))
        for _ in range(1500)
    ]
    lines += [make_line(GIANT_ORDER, product_id) for product_id in range(300)] + lines[
        :1
    ] * 700
    landing_files, landing_lines = _make_corrupted_deliveries()
    tables = {
        "bronze_aisles": [
            with_batch_metadata(choice((None, 1, 2, 3, 4)), choice(NAMES))
            for _ in range(30)
        ],
        "bronze_departments": [
            with_batch_metadata(choice((None, 1, 2, 3)), choice(NAMES))
            for _ in range(25)
        ],
        "bronze_products": [
            with_batch_metadata(
                choice((None, -4, *range(27))), choice(NAMES), make_key(), make_key()
            )
            for _ in range(150)
        ],
        "bronze_orders": orders,
        "bronze_order_products": lines,
        "landing_files": landing_files,
        "landing_lines": landing_lines,
        "data_dictionaries": _make_dictionaries(),
        "erasure_requests": list(enumerate((HOT_USER, HOT_USER, None, -5, 999))),
    }
    products_to_repair = [
        *rng.choices(tables["bronze_products"], k=200),
        (None, None),
        (3, 77),
    ]
    repairs = [
        (i, row[0], row[-1], make_key(), make_key())
        for i, row in enumerate(products_to_repair)
    ]
    return tables | {"product_repairs": repairs}


def make_non_finite_gap_orders() -> list[tuple]:
    """Build orders with NaN, infinite and finite gaps, each duplicated with a null gap."""
    return [
        (number, 1, "prior", number, 0, 0, value, date(2025, 1, 1), 1)
        for number, gap in enumerate((math.nan, math.inf, -math.inf, 4.0), start=1)
        for value in (gap, None)
    ]


def _make_corrupted_deliveries() -> tuple[list[tuple], list[tuple]]:
    """Build landing files and lines with deliberately malformed records but valid CSV quoting."""
    order_header = "order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day"
    gap_column = "days_since_prior_order"
    line_header = "order_id,product_id,add_to_cart_order,reordered"
    file_specs = [
        (
            "aisles",
            "a.csv",
            "aisle_id,aisle",
            ["1, Milk ", "", "  ", "\t", "aisle_id,aisle", "9"],
        ),
        (
            "aisles",
            "_hidden [1]: 100%.csv",
            '"aisle","aisle_id"',
            ['"",5', '"a,""b""",+06', ","],
        ),
        (
            "aisles",
            "../up.csv",
            "aisle_id,aisle",
            ["8,NULL,surplus", " 8,padded", "#8,hash"],
        ),
        ("aisles", "a.CSV", "aisle_id,aisle", ["70,ignored"]),
        ("aisles", "a.csv.tmp", "aisle_id,aisle", ["71,ignored"]),
        ("departments", "header_only.csv", "department_id,department", []),
        (
            "departments",
            "narrow.csv",
            "department_id",
            ["900", "9223372036854775808", "1,late"],
        ),
        (
            "products",
            "p.csv",
            "product_id,note,product_name,aisle_id,department_id",
            [
                '28,,"12"" Pie, Big", 1 ,900',
                "29,x,ends in\\,1,2",
                '2,,"a\\",1.5,1',
                "3,,,,",
            ],
        ),
        (
            "orders",
            "o1.csv",
            f"{order_header},{gap_column}",
            ["135,7,prior,3,1,8,", "1,7,train,2147483648,1,8,1e1"]
            + ["2,7,,1,1,8,NaN", "3,7,x,1,1,8,1d"],
        ),
        (
            "orders",
            "o2.csv",
            f"order_channel,{gap_column},{order_header},batch_id",
            [" App ,2.5,136,10,prior,1,0,0,77", ",,4,10,test,1,0,0,77", "web"],
        ),
        (
            "order_products",
            "l1.csv",
            line_header,
            ["135,28,1,0", "135,29,,x", "5,1,9,9,"] * 2,
        ),
        (
            "order_products",
            "l2.csv",
            line_header,
            ["135,28,2,1", ",1,1,1", "136,-4,1.0,1"],
        ),
        ("coupons", "c.csv", "coupon_id", ["x", "1,2"]),
        ("coupons", "again.csv", "coupon_id", ["1,2", "", "x"]),
        ("coupons", "nearly.csv", "coupon_id", ["x", "x"]),
    ]
    files = []
    lines = [(0, 99, "a line without a file")]
    for file_id, (entity, name, header, records) in enumerate(file_specs):
        arrived_at = datetime(2025, 3, 8, 23, 59, 59) + timedelta(minutes=47 * file_id)
        files.append(
            (file_id, entity, name, header, 2**40 + 3 - file_id % 5, arrived_at)
        )
        lines += [
            (100 * file_id + 3 * i + 1, file_id, text) for i, text in enumerate(records)
        ]
    return files, lines


def _make_dictionaries() -> list[tuple]:
    def make_document(table, columns, layer="bronze"):
        return json.dumps(
            {"tabela": table, "camada": layer, "colunas": columns}, indent=2
        )

    def make_column(name, sql_type):
        return {"nome": name, "tipo": sql_type, "descricao": None}

    products_json = make_document(
        "products",
        [
            make_column("aisle_id", "INT"),
            make_column("aisle_id", "string"),
            make_column("department_id", "boolean"),
        ]
        + [
            make_column("product_name", None),
            make_column("Product_Id", "int"),
            make_column(None, "int"),
            "stray",
        ],
    )
    renamed_columns = [
        make_column("aisle_id", "int"),
        make_column("id_corredor", "bigint"),
        make_column("preco", "int"),
    ]
    renamed_columns += [
        make_column("nome_produto", "BIGINT"),
        make_column("load_date", "date"),
    ]
    return [
        ("products.json", products_json),
        (
            "orders.json",
            make_document(
                "orders",
                [make_column("order_id", "int"), make_column("batch_id", "int")],
            ),
        ),
        (
            "gaps.json",
            make_document("orders", [make_column("days_since_prior_order", "int")]),
        ),
        ("bare.json", make_document("aisles", None)),
        ("silver.json", make_document("aisles", [], layer="silver")),
        ("renamed.json", make_document("produtos", renamed_columns, layer="silver")),
        (
            "flags.json",
            make_document(
                "order_products", [make_column("reordered", "boolean")], "silver"
            ),
        ),
        ("closed.json", products_json + "] and more"),
        ("forged.json", products_json + ', "x"] and more'),
        ("cut.json", products_json[:90]),
        ("trailing.json", products_json + " and more"),
        ("list.json", f"[{products_json}]"),
        ("quotes.json", products_json.replace('"', "'")),
        ("blank.json", ""),
    ]
