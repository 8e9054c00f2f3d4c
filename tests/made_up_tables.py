"""Small edge-case datasets for tests. All rows, including the malformed ones, are synthetic."""

import datetime
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablelearn.sources.tables import FLIGHT_FIELDS, SCHEMAS

NAN, INF = math.nan, math.inf

EDGE_CASE_NUMBERS = ["-0", "+1.", ".5", "0.5e0", "1E+1", "1e-999", "007", " 2\t"]
INVALID_NUMBERS = [
    "",
    "?",
    "NA",
    "NaN",
    "Infinity",
    "12d",
    "1f",
    "0x1p1",
    "1e999",
    "9" * 400,
    ".",
    "٣",
]
EDGE_CASE_TEXTS = [
    "",
    "T",
    " t ",
    "\xa0t",
    "\xe9",
    "é",
    "\uffee",
    "😀",
    "a b",
    "a\nb",
    "\x00",
    "'",
]


def write(folder, **rows_by_table):
    """Write every table to ``folder`` as Parquet. Tables with no rows supplied are left empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/{name}.parquet")
    return str(folder)


def make_flight(origin_id, origin_code, dest_id, dist, arrival_delay, **extra_fields):
    """Build a flight row, with unspecified fields set to null."""
    fields = {
        "origin_id": origin_id,
        "origin_code": origin_code,
        "dest_id": dest_id,
        **extra_fields,
    }
    fields |= {"dist": dist, "arrival_delay": arrival_delay}
    return tuple(fields.get(name) for name in FLIGHT_FIELDS)


def make_edge_case_rows():
    rng = random.Random(7)
    return {
        **_make_feeds(rng),
        "flights": _make_flights(rng),
        "graphml_files": list(enumerate(GRAPHML_FILES, start=-2)),
        "saved_models": _make_saved_models(rng),
        "class_scores": _make_class_scores(rng),
        "regression_scores": _make_regression_scores(rng),
        "matrix_entries": _make_matrix_entries(rng),
        "embeddings": _make_embeddings(rng),
    }


def _make_feeds(rng):
    def make_fields(template):
        """Expand a template into fields: ``#`` is a random number and ``a/b`` a random choice."""
        return [
            f"{rng.uniform(-1, 3):.2f}" if spec == "#" else rng.choice(spec.split("/"))
            for spec in template.split()
        ]

    def make_feed(separator, templates, header=None, extra_lines=()):
        lines = ["", " \t\r", separator, '""', *extra_lines]
        lines += [header, f" {header}\r"] if header else []
        for replacement in [None] * 40 + 3 * (
            EDGE_CASE_NUMBERS + INVALID_NUMBERS + EDGE_CASE_TEXTS
        ):
            record = make_fields(rng.choice(templates))
            if replacement is not None:
                record[rng.randrange(len(record))] = replacement
            lines.append(separator.join(record))
        clean_line = separator.join(make_fields(templates[0]))
        lines += [clean_line] * 30 + [
            f" {separator}\t".join(clean_line.split(separator)) + "\r"
        ]
        lines += [
            clean_line + separator,
            clean_line[:20],
            clean_line * 200,
            clean_line + "\n",
        ]
        rng.shuffle(lines)
        return list(zip(rng.sample(range(-50, 10**12), len(lines)), lines, strict=True))

    deposit_template = '# "admin."/student/pilot single/married basic.4y/unknown no/yes # yes no "cellular"/x'
    deposit_template += " # jan/dec # # # # success/failure"
    urls = "a+b/a%20b/%c3%B6/%C3/%E2%82x/%FF%41/%2520/%2B/100%/%4/%zz/é"
    return {
        "credit_lines": make_feed(
            ",", ["b/a # # u/t/? g/gg c/ff/aa v/o # t/f t/f # t/f g/s # # +/-"]
        ),
        "deposit_lines": make_feed(
            ";",
            [f'{deposit_template} # # # # # "yes"/no', f"{deposit_template} yes/no"],
            '"age";"job";"x"',
        ),
        "market_lines": make_feed(
            ",", ['"1" 2020 # # # # # # # "Up"/Down/up/NA/sUpper'], '"","Year","x"'
        ),
        "housing_lines": make_feed(
            ",", ["1 # 0/0/25 # 0 # # # # 1/2 # # # # #"], "id,crim,zn"
        ),
        "auto_lines": make_feed(
            ",", ["# 4/6 # # # # # 0/1 car"], "mpg,cylinders", ["\uffee", "😀"]
        ),
        "movie_lines": make_feed(
            "|", [f'1/2 "Up"/up/😀 1-Jan x {urls} 0 {"0/0/1 " * 17} 1']
        ),
    }


def _make_flights(rng):
    codes = ["BOS", "BOS", "LAX", "bos", "LAX ", "", None, "😀", "\uffee"]
    ids = [10397] * 6 + [1, 2, 3, 4, 5, -6, 2**40, None]
    rows = [
        make_flight(
            rng.choice(ids),
            rng.choice(codes[3:]),
            rng.choice([*ids, 99]),
            rng.choice([0, 500, 1000, 1001, 2600, -2000, None]),
            rng.choice([-5, 0, 7, None]),
            carrier=rng.choice(["007", "1e3", None]),
            tail_num=rng.choice(
                [*EDGE_CASE_TEXTS, 'say "hi", twice', "a\r\nb", "a\rb", "\\", "#", None]
            ),
            dest_code=rng.choice(codes),
        )
        for _ in range(150)
    ]
    rows += [make_flight(20, "BOS", 22, 2**31 - 1, delay) for delay in (-1, 0, 1)]
    rows += [
        make_flight(21, "BOS", 99, 1500, 3),
        make_flight(22, "LAX", None, None, 900),
    ]
    rows += [
        make_flight(30, None, 31, 10, 1),
        make_flight(None, None, None, None, None),
    ]
    rows += [make_flight(10397, "ATL", 100, 10, 0)] * 70
    rows += [make_flight(leg, f"L{leg}", leg + 1, 10, 0) for leg in range(100, 108)]
    return [*rows, (1, 1, "AA", "N1", 1, 1, "A", 2, "B", 1, 1, 1, 1, 1, 1, 1, 1)]


def _make_saved_models(rng):
    def random_weights(n_features, scale=1.0):
        return [rng.gauss(0, scale) for _ in range(n_features)]

    shared_weights = random_weights(47)
    return [
        (-1, "credit", "logistic", [*random_weights(46), NAN], 0.0),
        (0, "credit", "logistic", [None, *random_weights(46)], 0.0),
        (1, "credit", "logistic", shared_weights, None),
        (2, "credit", "logistic", shared_weights, 0.0),
        (3, "credit", "logistic", random_weights(47, 100), 1.0),
        (4, "credit", "svm", [0.0] * 47, None),
        (5, "deposit", "svm", random_weights(64), -1.0),
        (6, "deposit", "logistic", random_weights(64), INF),
        (7, "deposit", "tree", None, None),
        (8, "market", "logistic", random_weights(7, 0.01), 0.5),
        (9, "market", "logistic", [], 0.5),
        (10, "market", "linear", random_weights(7), 0.5),
        (11, "housing", "linear", random_weights(13), None),
        (12, "housing", "linear", random_weights(14), 1.0),
        (13, "auto", "linear", random_weights(7), 2.0),
        (14, "Auto", "linear", random_weights(7), 2.0),
        (15, "auto", "linear", None, 2.0),
    ]


def _make_class_scores(rng):
    def random_timestamp():
        return datetime.datetime(2024, 3, rng.randint(1, 3), rng.choice([0, 23]), 59)

    def random_probability():
        return rng.choice(
            [0.0, -0.0, 1.0, 0.5, 1e-300, None, NAN, -1.0, 2.0, *[rng.random()] * 9]
        )

    classes = [0.0, 1.0] * 4 + [None, NAN, -1.0, 0.5]
    rows = [
        (
            n,
            1,
            random_timestamp(),
            random_probability(),
            rng.choice(classes),
            rng.choice(classes),
        )
        for n in range(400)
    ]
    rows += [
        (1, 2 + label, random_timestamp(), random_probability(), 1.0, label)
        for label in (0, 1)
        for _ in range(9)
    ]
    rows += [(1, 4, random_timestamp(), 0.5, 0.0, label) for label in (0.0, 1.0, 1.0)]
    return [*rows, *rows[:20], (1, 5, random_timestamp(), None, None, None)]


def _make_regression_scores(rng):
    def random_value():
        return rng.choice([None, NAN, INF, *[rng.gauss(1e6, 1)] * 9])

    timestamp = datetime.datetime(2024, 3, 1)
    weights = [None, NAN, -INF, 0.0, 2.5, -1.0]
    rows = [
        (1, model_id, timestamp, random_value(), random_value(), rng.choice(weights))
        for model_id in (7, 11, 99) * 40
    ]
    return [
        *rows,
        *[(2, 13, timestamp, 0.3, 0.1, None)] * 8,
        (3, 12, timestamp, 1.0, 2.0, 3.0),
    ]


def _make_matrix_entries(rng):
    values = [0.0, 1.0, -1.0, 2.5, 4.0, None, NAN, INF]
    indices = [-3, 0, 0, 1, 2, 5, 15, 16, 2**40]
    rows = [
        (
            rng.choice("abcxA"),
            rng.choice(indices),
            rng.choice(indices),
            rng.choice(values),
        )
        for _ in range(400)
    ]
    long_row = [("a", 7, column, 1.0 + column % 3) for column in range(300)]
    return [*rows, *long_row, ("b", 9, 1, 2.0), ("b", 9, 1, -2.0)]


def _make_embeddings(rng):
    def random_vector():
        return [rng.gauss(0, 1) for _ in range(64)]

    duplicate = random_vector()
    rows = [(random_vector(), rng.choice([1, 2, -3, None])) for _ in range(90)]
    rows += [
        ([invalid_value, *random_vector()[1:]], 9)
        for invalid_value in (None, NAN, INF, -INF)
    ]
    rows += [
        (duplicate, 8),
        (duplicate, 7),
        (None, 1),
        ([], 1),
        (random_vector()[1:], 1),
        ([*duplicate, 1.0], 1),
    ]
    return [(vec_id, *row) for vec_id, row in enumerate(rows)]


GRAPHML_FILES = [
    "",
    "<graphml><graph><node id='cut'>",
    "<error>export timed out</error>",
    "<!DOCTYPE graphml [<!ENTITY x 'y'>]><graphml><node id='&x;'/></graphml>",
    "<graphml/>",
    """<?xml version="1.0" encoding="ISO-8859-1"?>
    <g:graphml xmlns:g="urn:example"><!-- <!DOCTYPE x> <node id="comment"/> -->
      <g:key id="n" attr.name="overruled"/><g:key id="t" attr.name="town"/>
      <g:key attr.name="no id"/>
      <g:graph>
        <g:node id="a"><g:data key="n"> Zoë &amp; Co </g:data><g:data key="t">Old</g:data>
          <g:graph><g:node id="inner"><g:data key="t">Deep</g:data></g:node></g:graph></g:node>
        <g:node id="a"><g:data key="t"><![CDATA[<node id="x"/>]]></g:data><g:data>no key</g:data>
          <g:data key="undeclared">1</g:data></g:node>
        <g:node><g:data key="n">no id</g:data></g:node><g:node id="A"/>
        <g:edge source="a" target="b" id="e"><g:data key="n">1</g:data><g:data key="n"/></g:edge>
        <g:edge source="only"/><g:edge source="a" target="a"/><g:edge source="a" target="b"/>
      </g:graph><g:key id="n" attr.name="name"/>
    </g:graphml>""",
    """<graphml><key id="t" attr.name="name"/><key id="n" attr.name="age"/><graph>
      <node id="a"><data key="t"/><data key="n">30</data></node><edge source="b" target="a"/>
    </graph></graphml>""",
]
