"""Identify the language of a text from its words, and from their parts where words are new.

Word and character n-gram frequencies per language are counted in Spark over
a bounded sample of labelled documents.  A known word scores by its log
frequency in each language.  A new word scores by its longest n-grams that
are known, so it falls back to shorter and shorter parts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.arrow import small_slices
from mercato.llm.sampling import bounded_sample

SAMPLE_ROWS = 2_500
LONGEST_GRAM = 4
SMOOTHING = 0.5
CACHED_WORDS = 200_000
UNKNOWN = "und"
LETTERS = regex.compile(r"\p{L}+").findall


def _log_shares(counts: DataFrame, langs: list[str]) -> dict[str, list[float]]:
    """Log frequency of each entry in every language, smoothed."""
    found: dict[str, list[float]] = {}
    totals = dict.fromkeys(langs, 0.0)
    for row in counts.collect():  # bounded by the sample
        found.setdefault(row["entry"], [0.0] * len(langs))[langs.index(row["lang"])] = row["count"]
        totals[row["lang"]] += row["count"]
    room = [totals[lang] + SMOOTHING * (len(found) + 1) for lang in langs]
    return {
        entry: [math.log((count + SMOOTHING) / total) for count, total in zip(by_lang, room, strict=True)]
        for entry, by_lang in found.items()
    }


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample_rows: int = SAMPLE_ROWS) -> dict:
    """Log frequencies of words and of n-grams of each length, from labelled documents.

    At most about ``sample_rows`` documents are used for learning, which bounds
    the model's size; all their words and n-grams count.  Rows without a text
    or a language teach nothing, and without any every text is ``und``.
    """
    labelled = docs.select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
    ).where("lang IS NOT NULL AND text IS NOT NULL")
    found = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    words = (
        bounded_sample(labelled, sample_rows, "id")
        .select("lang", F.explode(found).alias("entry"))
        .groupBy("lang", "entry").count()
        .persist()
    )
    langs = sorted(row["lang"] for row in words.select("lang").distinct().collect())
    marked = F.concat(F.lit(" "), "entry", F.lit(" "))
    tables = [_log_shares(words, langs)]
    for n in range(1, LONGEST_GRAM + 1):
        starts = F.sequence(F.lit(1), F.greatest(F.char_length(marked) - n + 1, F.lit(1)))
        grams = words.select("lang", "count", F.explode(F.transform(starts, lambda at, n=n: marked.substr(at, F.lit(n)))).alias("entry"))
        tables.append(_log_shares(grams.groupBy("lang", "entry").agg(F.sum("count").alias("count")), langs))
    words.unpersist()
    return {"langs": langs, "words": tables[0], "grams": tables[1:]}


class WordScores(dict):
    """Log likelihood of a word in each language, found once and remembered."""

    def __init__(self, model: dict):
        self.known, self.grams = model["words"], model["grams"]
        self.nothing = [0.0] * len(model["langs"])

    def __missing__(self, word: str) -> list[float]:
        scores = self.known.get(word) or self._by_parts(f" {word} ")
        self[word] = scores
        return scores

    def _by_parts(self, marked: str) -> list[float]:
        for n in range(len(self.grams), 0, -1):
            table = self.grams[n - 1]
            parts = [table[g] for g in (marked[i : i + n] for i in range(len(marked) - n + 1)) if g in table]
            if parts and (n > 1 or len(parts) > 2):  # the two marks alone say nothing
                return [sum(by_lang) / len(parts) for by_lang in zip(*parts, strict=True)]
        return self.nothing


def _predict(batches: Iterable[pa.RecordBatch], model: dict) -> Iterator[pa.RecordBatch]:
    scores, langs = WordScores(model), model["langs"]
    for part in small_slices(batches):
        named, sure = [], []
        for text in part.column(1).to_pylist():
            words = Counter(LETTERS((text or "").lower()))
            if not words or not langs:
                named.append(UNKNOWN)
                sure.append(0.0)
                continue
            if len(scores) > CACHED_WORDS:
                scores.clear()
            sums = [0.0] * len(langs)
            for word, count in words.items():
                for i, score in enumerate(scores[word]):
                    sums[i] += count * score
            best = max(sums)
            named.append(langs[sums.index(best)])
            sure.append(1 / sum(math.exp(max(-700.0, x - best)) for x in sums))
        yield pa.RecordBatch.from_arrays(
            [part.column(0), pa.array(named, pa.string()), pa.array(sure, pa.float64())], ["doc_id", "lang_pred", "score"]
        )


def identify(docs: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The likeliest language of each whole text and its posterior probability.

    Returns doc_id, lang_pred and score, one row per input row.  Texts that
    are null or hold no letter are ``und`` with score 0.  Equal scores go to
    the first language by name.  Very long texts are read whole, and an empty
    table gives an empty result.  Other columns are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        partial(_predict, model=model), f"doc_id {kind}, lang_pred string, score double"
    )
