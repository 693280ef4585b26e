"""Baskets, delivery stages, city spellings and review words against reference SQL and hand-worked rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck_for
from mercato.functions.text import without_accents
from mercato.plans import baskets, delivery, spellings
from mercato.plans import from_folder as q
from mercato.sources.cleaning import staged_from_tables

REFERENCE = {
    "delivery_stage_times": delivery.DELIVERY_STAGE_TIMES_SQL,
    "products_bought_together": baskets.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "review_complaint_words": spellings.REVIEW_COMPLAINT_WORDS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", REFERENCE)
def test_analyses_equal_their_reference_sql(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    assert_same(getattr(q, name)(spark, path), duck_for(path), REFERENCE[name])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_city_names_equal_the_most_frequent_form(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    names = q.standard_city_names(spark, path).withColumn("standard_city", F.lower("standard_city"))
    assert_same(names, duck_for(path), spellings.STANDARD_CITY_FORMS_SQL)


def test_spellings_of_one_place_share_its_most_frequent_form(spark):
    # Made-up spellings: accents composed and not, a no-break space, and a hyphen that counts.
    given = ["São Paulo", "sao  paulo", "São Paulo ", "sao-paulo", "SaoPaulo", None]
    cities = spark.createDataFrame([("sp", c) for c in given] + [("RJ", "sao paulo")], "state string, city string")
    none = cities.limit(0)
    rows = spellings.standard_city_names(staged_from_tables({"customers": cities, "sellers": none, "geolocation": none})).collect()
    found = {(r["state_code"], r["spelling"]): r["standard_city"] for r in rows}
    assert found == {
        ("SP", "São Paulo"): "São Paulo", ("SP", "sao  paulo"): "São Paulo", ("SP", "São Paulo "): "São Paulo",
        ("SP", "sao-paulo"): "Sao-Paulo", ("SP", "SaoPaulo"): "Saopaulo", ("SP", None): None, ("RJ", "sao paulo"): "Sao Paulo",
    }


def test_accents_go_whether_composed_or_not(spark):
    row = spark.createDataFrame([("ÇedilhaẤ çấ ñ ø 12",)], "t string").select(without_accents(F.col("t")).alias("t")).first()
    assert row["t"] == "CedilhaA ca n ø 12"


def test_words_of_made_up_reviews(spark):
    reviews = spark.createDataFrame(
        [("a", 1, "Não", "veio, NAO veio"), ("a", 1, "Não", "veio, NAO veio"), ("b", 5, None, "veio2dias"), ("c", 2, None, "!!"), ("d", None, "veio", None)],
        "review_id string, review_score long, review_comment_title string, review_comment_message string",
    )
    rows = {r["word"]: tuple(r)[1:] for r in spellings.review_complaint_words(reviews).collect()}
    assert rows == {"nao": (1, 0, 1.0, 0.0, None), "veio": (1, 1, 1.0, 1.0, 1.0), "dias": (0, 1, 0.0, 1.0, 0.0)}
