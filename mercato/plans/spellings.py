"""Analyses of free text: spellings of cities and words of reviews."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import safe_divide, title_case
from mercato.functions.text import composed, single_spaced, without_accents
from mercato.sources.cleaning import STAGED_TABLES_SQL, Staged

LOW_SCORES = (1, 2)


def standard_city_names(staged: Staged) -> DataFrame:
    """Each spelling of a city with the standard name of its place.

    Spellings of a state that differ only in case, accents and white space
    name one place; its most frequent form in lower case gives the name.  Rows
    are counted per spelling first, so all later steps see distinct spellings.
    """
    cities = [t.select(F.upper("state").alias("state_code"), F.col("city").alias("spelling")) for t in (staged.customers, staged.sellers, staged.geolocation)]
    counted = reduce(DataFrame.unionAll, cities).groupBy("state_code", "spelling").agg(F.count(F.lit(1)).alias("n_rows"))
    written = counted.withColumn("form", composed(single_spaced(F.lower("spelling"))))
    places = written.withColumn("place", without_accents(F.col("form")))
    rows = places.withColumn("form_rows", F.sum("n_rows").over(Window.partitionBy("state_code", "place", "form")))
    best = F.first("form").over(Window.partitionBy("state_code", "place").orderBy(F.desc("form_rows"), "form"))
    return rows.select("state_code", "spelling", title_case(best).alias("standard_city"), "n_rows")


def review_complaint_words(reviews: DataFrame) -> DataFrame:
    """Each word of the raw reviews with its share among low scores and among the others.

    Exactly repeated rows count once, and a word counts once per review.  A
    review without a score belongs to neither side.
    """
    text = F.concat_ws(" ", "review_comment_title", "review_comment_message")
    words = F.array_distinct(F.regexp_extract_all(without_accents(F.lower(text)), F.lit(r"\p{L}+"), F.lit(0)))
    worded = reviews.distinct().select(F.col("review_score").isin(*LOW_SCORES).alias("low"), words.alias("words")).where(F.size("words") > 0)
    low, other = F.count_if("low"), F.count_if(~F.col("low"))
    counted = worded.select("low", F.explode("words").alias("word")).groupBy("word").agg(low.alias("low_reviews"), other.alias("other_reviews"))
    low_share = safe_divide(F.col("low_reviews"), worded.agg(low).scalar())
    other_share = safe_divide(F.col("other_reviews"), worded.agg(other).scalar())
    shares = counted.withColumns({"low_share": low_share, "other_share": other_share})
    return shares.withColumn("lift", safe_divide(F.col("low_share"), F.col("other_share")))


STANDARD_CITY_FORMS_SQL = f"""
WITH {STAGED_TABLES_SQL},
cities AS (
    SELECT upper(state) AS state_code, city AS spelling FROM stg_customers
    UNION ALL SELECT upper(state), city FROM stg_sellers UNION ALL SELECT upper(state), city FROM stg_geolocation
),
forms AS (
    SELECT *, nfc_normalize(trim(regexp_replace(lower(spelling), '\\s+', ' ', 'g'))) AS form FROM cities
),
ranked AS (SELECT state_code, strip_accents(form) AS place, form, count(*) AS n FROM forms GROUP BY ALL),
best AS (
    SELECT state_code, place, form AS standard FROM ranked
    QUALIFY row_number() OVER (PARTITION BY state_code, place ORDER BY n DESC, encode(form)) = 1
)
SELECT f.state_code, f.spelling, any_value(b.standard) AS standard_city, count(*) AS n_rows
FROM forms f JOIN best b ON f.state_code IS NOT DISTINCT FROM b.state_code AND strip_accents(f.form) IS NOT DISTINCT FROM b.place
GROUP BY 1, 2
"""

REVIEW_COMPLAINT_WORDS_SQL = """
WITH reviews AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM order_reviews)),
words AS (
    SELECT DISTINCT id, review_score IN (1, 2) AS low, unnest(regexp_extract_all(
        strip_accents(lower(concat_ws(' ', review_comment_title, review_comment_message))), '\\p{L}+')) AS word
    FROM reviews
),
sides AS (SELECT count(DISTINCT id) FILTER (low) AS low_all, count(DISTINCT id) FILTER (NOT low) AS other_all FROM words)
SELECT word, count(*) FILTER (low) AS low_reviews, count(*) FILTER (NOT low) AS other_reviews,
       count(*) FILTER (low) / nullif(any_value(low_all), 0) AS low_share,
       count(*) FILTER (NOT low) / nullif(any_value(other_all), 0) AS other_share,
       low_share / nullif(other_share, 0) AS lift
FROM words, sides GROUP BY word
"""
