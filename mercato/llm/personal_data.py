"""Find personal data with patterns, word lists and context that vote on each span.

Patterns propose spans.  Four kinds are certain by their own rules; others
(national phone numbers, bare account numbers) depend on the votes of three
labelers: the span's form and checksum, lists of area codes, issuers and
other known prefixes and endings, and the words before it.  Nobody labels spans by hand: expectation-maximisation over
the counts of all vote patterns in the corpus estimates how reliable each
labeler is, and these weighted votes train the final classifier, which also
knows the span's shape.  Everything is built from column expressions.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.stored import stored

# Possessive loops and a look-behind at the start of a run keep the work linear
# on long runs; they find the same spans as the plain patterns.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "local_phone": r"(?<![0-9+)(.-])(?<!\+[0-9]{1,3}\x20)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])",
    "account": r"(?<![\p{L}0-9.+-])[0-9]{8,19}(?![\p{L}0-9-])",
}
BASE = ("email", "ip", "card", "phone")
KINDS = tuple(PATTERNS)
LABELERS = ("form", "list", "context")
YES, NO, ABSTAIN = 1, 0, -1
CONTEXT = 32
CHUNK = 256

BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
KNOWN_ENDINGS = r"\.(?:com|org|net|edu|gov|info|io|eu|de|fr|es|it|uk|us|nl|ch|at|be|pt|br|mx)$"
RESERVED_NETWORKS = r"^(?:0|10|127|255|192\.168|169\.254)\."
CARD_PREFIXES = r"^(?:3[0-9]|4|5[1-5]|2[2-7]|6)"
# Area codes in use in North America, whose national numbers have this form.
AREA_CODES = """
201-210 212-220 223-229 231 234-236 239 240 242 246 248-254 256 257 260 262-264 267-270 272 274 276 279 281 284 289
301-310 312-321 323 325-327 329-332 334 336 337 339-341 343 345-347 350-354 357 360 361 363-365 367-369 380 382 385 386
401-410 412-419 423-425 428 430-432 434 435 437 438 440-443 445 447 448 450 458 460 463 464 468-470 472-475 478-480 484
501-510 512-520 530 531 534 539-541 548 551 557 559 561-564 567 570-575 579-582 584-587
601-610 612-620 623 624 626 628-631 636 639-641 645-647 649-651 656-662 664 667 669-672 678-684 686 689
701-709 712-721 724-728 730-732 734 737 740 742 743 747 753 754 757 758 760 762 763 765 767 769-775 778-782 784-787
801-810 812-820 825 826 828-832 835 837-840 843 845 847-850 854 856-865 867-870 872 873 876 878 879
901-910 912-920 924 925 928-931 934 936-943 945 947-949 951 952 954 956 959 970-973 975 978-980 983-986 989
"""
UNUSED_AREAS = r"^\(?(?:[01]|[2-9]11|[2-9]9|37|96)"
LOCAL_FORM = r"^(?:\([0-9]{3}\)\x20|[0-9]{3}([\x20.-]))(?!.11)[2-9][0-9]{2}(?:\1|-)[0-9]{4}$"
NO_EXCHANGE = r"^\(?[0-9]{3}\)?[\x20.-](?:[01]|.11)"
REPEATED_DIGIT = r"([0-9])(?:[^0-9]?\1){5}"
# Numbers of card issuers by length, and bank routing numbers.
ISSUERS = r"^(?:4[0-9]{12}(?:[0-9]{3}){0,2}|(?:5[1-5]|2[2-7]|6[05])[0-9]{14}|3[47][0-9]{13}|(?:0[1-9]|1[0-2]|2[1-9]|3[0-2]|6[1-9]|7[0-2]|80)[0-9]{7})$"
BOOKS_AND_DATES = r"^(?:97[89][0-9]{10}|(?:19|20)[0-9]{2}(?:0[1-9]|1[0-2])(?:0[1-9]|[12][0-9]|3[01])(?:[0-9]{4}|[0-9]{6})?)$"
PERSONAL_CUES = r"(?i)(?:mail|contact|phone|tel|call|mobil|fax|card|account|konto|cuenta|compte|iban|name|address|adresse)[^\n]{0,12}$"
TECHNICAL_CUES = r"(?i)(?:version|build|order|ticket|issue|isbn|serial|release|page|rfc)[^\n]{0,12}$"

_SPAN = "struct<nth:int,kind:string,start:int,end:int,base:boolean,form:int,list:int,context:int,shape:string>"


def _area_codes() -> list[str]:
    spans = [(part.split("-")[0], part.split("-")[-1]) for part in AREA_CODES.split()]
    return [str(code) for first, last in spans for code in range(int(first), int(last) + 1)]


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, YES).when(no, NO).otherwise(ABSTAIN)


def _form(kind: str, value: Column) -> Column:
    """Vote of the value's own form: the rules of its kind, checksums and repeated digits."""
    if kind == "local_phone":
        odd = value.rlike(NO_EXCHANGE) | value.rlike(REPEATED_DIGIT)
        return _vote(~odd & value.rlike(LOCAL_FORM), odd)
    if kind == "account":
        repeated, checked = value.rlike(REPEATED_DIGIT), F.call_function("luhn_check", value)
        return _vote(~repeated & checked, repeated | (F.char_length(value) >= 12))  # shorter ones often have no check digit
    valid = _valid(kind, value)
    return _vote(valid, ~valid)


def _valid(kind: str, value: Column) -> Column:
    """Whether the value meets the rules of a kind that is certain by them."""
    digits = F.char_length(F.regexp_replace(value, "[^0-9]", ""))
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "phone":
        return digits.between(9, 15)
    if kind == "card":
        return digits.between(12, 19) & F.call_function("luhn_check", F.regexp_replace(value, r"[\x20-]", ""))
    return F.lit(True)


def _listed(kind: str, value: Column) -> Column:
    """Vote of the lists of known endings, networks and prefixes."""
    if kind == "email":
        return _vote(F.lower(value).rlike(KNOWN_ENDINGS), F.lit(False))
    if kind == "ip":
        return _vote(F.lit(False), value.rlike(RESERVED_NETWORKS))
    if kind == "card":
        return _vote(value.rlike(CARD_PREFIXES), ~value.rlike(CARD_PREFIXES))
    if kind == "local_phone":
        return _vote(F.regexp_extract(value, "[0-9]{3}", 0).isin(_area_codes()), value.rlike(UNUSED_AREAS))
    if kind == "account":
        return _vote(value.rlike(ISSUERS) & ~value.rlike(BOOKS_AND_DATES), value.rlike(BOOKS_AND_DATES))
    return F.lit(ABSTAIN)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """An expression over a value that is worked out once, however often the expression names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _chunks(values: Column) -> Column:
    """An array cut into short ones; growing an array item by item costs the square of its length."""
    begins = F.when(F.size(values) > 0, F.sequence(F.lit(0), F.size(values) - 1, F.lit(CHUNK))).otherwise(F.array().cast("array<int>"))
    return F.transform(begins, lambda begin: F.slice(values, begin + 1, CHUNK))


def _running_sums(lengths: Column) -> Column:
    """The sum of each number and all before it, in two levels of short sums."""
    def within(numbers: Column) -> Column:
        add = lambda done, x: F.concat(done, F.array(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)) + x))
        return F.when(F.size(numbers) > 0, F.aggregate(numbers, F.array().cast("array<int>"), add)).otherwise(F.array().cast("array<int>"))

    def joined(parts: Column) -> Column:
        totals = within(F.transform(parts, lambda part: F.element_at(part, -1)))
        return _bound(totals, lambda ends: F.flatten(F.transform(
            parts, lambda part, i: F.transform(part, lambda x: x + F.coalesce(F.get(ends, i - 1), F.lit(0)))
        )))

    return _bound(lengths, lambda xs: _bound(F.transform(_chunks(xs), within), joined))


def _spans(text: Column, kind: str) -> Column:
    """Places and votes of all matches of a kind, in order.

    The lengths of the matches and of the text between them add up to the places.
    """
    matches = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
    gaps = F.split(text, PATTERNS[kind], -1)  # one more than matches: the last is the text after them
    pieces = F.zip_with(gaps, matches, lambda gap, value: F.struct(
        (F.char_length(gap) + F.char_length(value)).alias("length"), F.right(gap, F.lit(CONTEXT)).alias("gap"), value.alias("value")
    ))

    def described(value: Column, end: Column, before: Column) -> Column:
        length, form = F.char_length(value), _form(kind, value)
        shape = F.concat_ws(":", F.lit(kind), F.least(length, F.lit(40)).cast("string"), value.rlike(r"[\x20()-]").cast("string"))
        return F.struct(
            F.lit(KINDS.index(kind)).alias("nth"), F.lit(kind).alias("kind"), (end - length).alias("start"), end.alias("end"),
            (F.lit(kind in BASE) & (form == YES)).alias("base"), form.alias("form"), _listed(kind, value).alias("list"),
            _vote(before.rlike(PERSONAL_CUES), before.rlike(TECHNICAL_CUES)).alias("context"), shape.alias("shape"),
        )

    def placed(pieces: Column, ends: Column) -> Column:
        def one(piece: Column, i: Column) -> Column:
            # Eight matches with the text between them are never shorter than the context.
            earlier = F.slice(pieces, F.greatest(i - 8, F.lit(0)) + 1, F.least(i, F.lit(8)))
            around = F.concat(F.array_join(F.transform(earlier, lambda p: F.concat(p["gap"], p["value"])), ""), piece["gap"])
            return _bound(F.right(around, F.lit(CONTEXT)), lambda before: described(piece["value"], F.get(ends, i), before))

        return F.transform(pieces, one)

    whole = F.filter(pieces, lambda piece: piece["value"].isNotNull())
    found = _bound(whole, lambda p: _bound(_running_sums(F.transform(p, lambda x: x["length"])), lambda ends: placed(p, ends)))
    # A span of a base kind that breaks the rules of its kind is none.
    return F.filter(found, lambda s: s["base"]) if kind in BASE else found


def candidates(text: Column) -> Column:
    """All proposed spans of a text with their votes; none for null."""
    text = F.coalesce(text, F.lit(""))
    return F.concat(*[_spans(text, kind).cast(f"array<{_SPAN}>") for kind in KINDS])


def _reliabilities(patterns: list, rounds: int = 50) -> dict[tuple, float]:
    """Probability that a span is personal, for each pattern of votes, by expectation-maximisation."""
    right = {(labeler, truth): 0.8 for labeler in LABELERS for truth in (YES, NO)}
    share = defaultdict(lambda: 0.5)
    belief: dict[tuple, float] = {}
    for _ in range(rounds):
        for row in patterns:
            odds = math.log(share[row["kind"]] / (1 - share[row["kind"]]))
            for labeler in LABELERS:
                if row[labeler] != ABSTAIN:
                    yes, no = right[labeler, YES], right[labeler, NO]
                    odds += math.log(yes / (1 - no)) if row[labeler] == YES else math.log((1 - yes) / no)
            belief[row["kind"], *(row[x] for x in LABELERS)] = 1 / (1 + math.exp(-odds))
        weighed = [(row, row["count"], belief[row["kind"], *(row[x] for x in LABELERS)]) for row in patterns]
        for labeler in LABELERS:
            voted = [w for w in weighed if w[0][labeler] != ABSTAIN]
            for truth in (YES, NO):
                of_truth = [(row[labeler] == truth, n * (p if truth else 1 - p)) for row, n, p in voted]
                # Two right votes for each wrong one are taken as given, so no labeler turns around.
                right[labeler, truth] = min(0.99, max(0.51, (sum(n for hit, n in of_truth if hit) + 2) / (sum(n for _, n in of_truth) + 3)))
        for kind in {row["kind"] for row in patterns}:
            own = [(n, p) for row, n, p in weighed if row["kind"] == kind]
            share[kind] = (sum(n * p for n, p in own) + 1) / (sum(n for n, _ in own) + 2)
    return belief


def train(found: DataFrame) -> dict[str, float]:
    """The final classifier from column ``found`` of candidates over the whole corpus.

    Maps a shape and its votes to a probability.  Its size is bounded by the
    number of kinds, lengths and vote patterns, not by the data.
    """
    counts = found.select(F.inline("found")).groupBy("kind", "shape", *LABELERS).count().collect()
    by_votes: dict[tuple, int] = defaultdict(int)
    for row in counts:
        by_votes[row["kind"], *(row[x] for x in LABELERS)] += row["count"]
    names = ("kind", *LABELERS, "count")
    belief = _reliabilities([dict(zip(names, (*votes, n), strict=True)) for votes, n in by_votes.items()])
    logit = lambda p: math.log(max(p, 1e-6) / max(1 - p, 1e-6))

    def rates(key: str) -> dict[str, float]:
        sums: dict[str, list[float]] = defaultdict(lambda: [1.0, 2.0])
        for row in counts:
            sums[row[key]][0] += row["count"] * belief[row["kind"], *(row[x] for x in LABELERS)]
            sums[row[key]][1] += row["count"]
        return {name: hits / total for name, (hits, total) in sums.items()}

    kinds, shapes = rates("kind"), rates("shape")
    return {
        ":".join([row["shape"], *(str(row[x]) for x in LABELERS)]): 1 / (1 + math.exp(
            -logit(belief[row["kind"], *(row[x] for x in LABELERS)]) - logit(shapes[row["shape"]]) + logit(kinds[row["kind"]])
        ))
        for row in counts
    }


def accepted(found: str | Column, model: dict[str, float]) -> Column:
    """Base spans and those that the classifier takes for personal, sorted by place."""
    likely = [key for key, probability in sorted(model.items()) if probability >= 0.5]
    known = F.array(*[F.lit(key) for key in likely]) if likely else F.array().cast("array<string>")
    name = lambda s: F.concat_ws(":", s["shape"], *[s[x].cast("string") for x in LABELERS])
    taken = F.filter(found, lambda s: s["base"] | F.array_contains(known, name(s)))
    return F.array_sort(F.transform(taken, lambda s: F.struct(s["start"], s["nth"], s["kind"], s["end"], s["base"])))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of each document: doc_id and spans (start, nth, kind, end, base).

    One row per input row.  Null and empty texts have no spans.  Other
    columns are not read.
    """
    found = stored(docs.select(F.col(id_col).alias("doc_id"), candidates(F.col(text_col)).alias("found")), "personal-data")
    return found.select("doc_id", accepted("found", train(found)).alias("spans"))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with each span of personal data replaced by its kind in angle brackets.

    All columns stay; null texts stay null.  Of overlapping spans the first
    one is replaced.
    """
    free = next(name for name in (f"found_{i}" for i in range(len(docs.columns) + 1)) if name not in docs.columns)
    searched = stored(docs.withColumn(free, candidates(F.col(text_col))), "personal-data")
    model = train(searched.select(F.col(free).alias("found")))
    return searched.withColumn(text_col, _masked(F.col(text_col), accepted(free, model))).drop(free)


def _masked(text: Column, spans: Column) -> Column:
    """The text with its spans replaced; works through some of them at a time, on the text they cover."""
    state = lambda at, out, rest: F.struct(at.alias("at"), out.alias("out"), rest.alias("rest"))
    after = lambda rest, skipped: F.substring(rest, skipped + 1, F.char_length(rest))

    def replaced(done: Column, span: Column) -> Column:
        between = F.substring(done["rest"], F.lit(1), span["start"] - done["at"])
        label = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        return F.when(span["start"] < done["at"], done).otherwise(
            state(span["end"], F.concat(done["out"], between, label), after(done["rest"], span["end"] - done["at"]))
        )

    def some(done: Column, chunk: Column) -> Column:
        reach = F.array_max(F.transform(chunk, lambda span: span["end"])) - done["at"]
        covered = F.substring(done["rest"], F.lit(1), F.greatest(reach, F.lit(0)))
        return _bound(F.aggregate(chunk, state(done["at"], F.lit(""), covered), replaced), lambda part: state(
            part["at"], F.concat(done["out"], part["out"]), after(done["rest"], part["at"] - done["at"])
        ))

    whole = _bound(spans, lambda found: F.aggregate(
        _chunks(found), state(F.lit(0), F.lit(""), text), some, lambda done: F.concat(done["out"], done["rest"])
    ))
    return F.when(text.isNotNull(), whole)
