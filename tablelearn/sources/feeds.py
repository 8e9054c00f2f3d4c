"""Format definitions for the six raw delimited text feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelearn.runtime.frames import spread
from tablelearn.sources.delimited import FLAG, NUMBER, TEXT, URL, Feed, make_label_type
from tablelearn.sources.tables import read_table

# Credit applications. The lender masks the categorical fields, so they are named by position.
CREDIT_FEED = Feed(
    name="credit",
    separator=",",
    fields={
        "masked_0": TEXT,
        "age": NUMBER,
        "debt": NUMBER,
        "masked_3": TEXT,
        "masked_4": TEXT,
        "masked_5": TEXT,
        "masked_6": TEXT,
        "years_employed": NUMBER,
        "masked_8": TEXT,
        "masked_9": TEXT,
        "credit_score": NUMBER,
        "masked_11": TEXT,
        "masked_12": TEXT,
        "zip_code": NUMBER,
        "income": NUMBER,
        "decision": make_label_type("+", "-"),
    },
)

# Economic indicators recorded with each bank call. Older records omit these fields.
ECONOMIC_INDICATORS = (
    "emp_var_rate",
    "price_index",
    "confidence_index",
    "interest_rate",
    "employed",
)

DEPOSIT_FEED = Feed(
    name="deposit",
    separator=";",
    fields={
        "age": NUMBER,
        "job": TEXT,
        "marital": TEXT,
        "education": TEXT,
        "in_default": TEXT,
        "balance": NUMBER,
        "housing": TEXT,
        "loan": TEXT,
        "contact": TEXT,
        "contact_day": NUMBER,
        "contact_month": TEXT,
        "duration": NUMBER,
        "campaign": NUMBER,
        "pdays": NUMBER,
        "previous": NUMBER,
        "poutcome": TEXT,
        **dict.fromkeys(ECONOMIC_INDICATORS, NUMBER),
        "answer": make_label_type("yes", "no"),
    },
    header=("age", "job"),
    optional=ECONOMIC_INDICATORS,
    drop_quotes=True,
)

# Features available before market close. The same-day return is excluded to avoid target leakage.
MARKET_FEATURES = ("year", "lag1", "lag2", "lag3", "lag4", "lag5", "volume")

MARKET_FEED = Feed(
    name="market",
    separator=",",
    fields={
        "row_name": TEXT,
        **dict.fromkeys(MARKET_FEATURES, NUMBER),
        "today": NUMBER,
        "direction": TEXT,
    },
    header=('""', '"Year"'),
)

# Numeric features of a district, in file order.
HOUSING_FEATURES = tuple(
    "crim zn indus chas nox rm age dis rad tax ptratio census lstat".split()
)

HOUSING_FEED = Feed(
    name="housing",
    separator=",",
    fields={
        "row_name": TEXT,
        **dict.fromkeys(HOUSING_FEATURES, NUMBER),
        "medv": NUMBER,
    },
    header=("id", "crim"),
)

# Numeric features of a car, in file order.
AUTO_FEATURES = tuple(
    "cylinders displacement horsepower weight acceleration year origin".split()
)

AUTO_FEED = Feed(
    name="auto",
    separator=",",
    fields={"mpg": NUMBER, **dict.fromkeys(AUTO_FEATURES, NUMBER), "car_name": TEXT},
    header=("mpg", "cylinders"),
)

# Movie genres, in the order of their flag columns.
GENRES = tuple(
    "Unknown Action Adventure Animation Childrens Comedy Crime Documentary Drama Fantasy FilmNoir "
    "Horror Musical Mystery Romance SciFi Thriller War Western".split()
)

MOVIE_FEED = Feed(
    name="movie",
    separator="|",
    fields={
        "movie_id": TEXT,
        "title": TEXT,
        "release_date": TEXT,
        "video_release_date": TEXT,
        "url": URL,
        **dict.fromkeys(GENRES, FLAG),
    },
)

FEEDS = (CREDIT_FEED, DEPOSIT_FEED, MARKET_FEED, HOUSING_FEED, AUTO_FEED, MOVIE_FEED)


def read_feed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read the raw lines of ``feed`` from a data folder, ready for parsing."""
    return spread(read_table(spark, folder, feed.table), "line_id")
