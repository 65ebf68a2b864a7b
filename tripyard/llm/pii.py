"""Find and redact personal data with SQL functions only.

Strict rules give the spans that always count. Loose generators propose more
(anything with an @ in it, long numbers in any grouping); boosted trees judge
those by format and context. The trees learn from the corpus itself: a
candidate that passes a strict rule, has the format of a national phone number
or of an address in any script, or follows a word such as "phone" or "account"
is an example for, any other an example against. Candidates are described by a
few small features, so the whole corpus trains on one table of feature codes
with counts, and the verdict is a short list of codes that a scan can test.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.session import ensure_checkpoint_dir

#: Strict rules. A match starts where its run of characters starts or the last match ended, so no run is read twice.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
OCTETS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$"
#: Loose generators.
LOOSE_EMAIL = r"(?:\G|(?<![^\s@<>\"',;]))[^\s@<>\"',;]++@[^\s@<>\"',;]++"
LOOSE_NUMBER = r"(?<![0-9A-Za-z])\+?[0-9](?:[ ()./-]{0,3}[0-9]){6,40}+(?![0-9A-Za-z])"
KINDS = ("email", "ip", "card", "phone", "number")  # "number": account-like, found by the trees
#: Addresses in any script, and phone numbers as written within a country; a bracket before the area code is not part of the match.
ANY_EMAIL = r"(?:^|[^\p{L}\p{M}\p{N}._%+-])[\p{L}\p{M}\p{N}._%+-]++@[\p{L}\p{M}\p{N}-]++(?:\.[\p{L}\p{M}\p{N}-]++)++"
_NATIONAL = (
    r"(?:(?:1[ .-]?\(?)?[0-9]{3}(?:\)[ -]?|[ .-])[0-9]{3}[ .-][0-9]{4}"  # (826) 555-4081
    r"|0[1-9](?:[ .-][0-9]{2}){4}|[6-9][0-9]{2}(?: [0-9]{2}){3}"  # 01 23 45 67 89, 612 34 56 78
    r"|0[1-9][0-9]{1,4}(?:\)[ /-]?|[ /-]{1,3})[0-9]{2,8}(?:[ -][0-9]{1,5}){0,4})"  # 030 12345678, 020 7946 0958
)
NATIONAL_PHONE = rf"^{_NATIONAL}(?:[ (./-]{{1,3}}{_NATIONAL})*$"
_NUMBER_WORD = (
    r"(?i)(?<!\p{L})(?:(?:tele|mobil|cell)?(?:phone|fon)|téléphone|teléfono|tel|mobile?|móvil|handy|fax|card|karte|kreditkarte|carte|"
    r"tarjeta|account|acct|konto|cuenta|compte|iban)(?:nummer| ?(?:number|no|nr))?[^\p{L}\p{N}]{0,4}$"
)
_MAIL_WORD = r"(?i)mail[^\p{L}\p{N}]{0,4}$"
_SPANS = "array<struct<kind: string, start: int, end: int, value: string, before: string>>"
PRECISION = 0.95  # least share of examples for, in a code or above the trees' threshold


def matches(text: Column, pattern: str, kind: str, hint: str) -> Column:
    """Non-overlapping matches from the left with their places in code points; texts without ``hint`` are not searched."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(found.alias("value"), F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("before"))

    def place(done: Column, pair: Column) -> Column:
        start = done["at"] + F.char_length(pair["before"])
        end = start + F.char_length(pair["value"])
        span = F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["value"].alias("value"),
            F.right(pair["before"], F.lit(16)).alias("before"),
        )
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    none = F.array().cast(_SPANS)
    placed = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), place, lambda done: done["spans"])
    return F.when(text.rlike(hint), placed).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    return F.char_length(_digits(value)).between(16, 19) & F.call_function("luhn_check", _digits(value))


def _is_phone(value: Column) -> Column:
    return F.char_length(_digits(value)).between(8, 15)


def strict_spans(text: Column) -> Column:
    """E-mail and IP addresses, card and phone numbers, by kind and place."""
    return F.concat(
        matches(text, EMAIL, "email", "@"),
        F.filter(matches(text, IP, "ip", r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"), lambda s: s["value"].rlike(OCTETS)),
        F.filter(matches(text, CARD, "card", r"[0-9](?:[ -]?[0-9]){15}"), lambda s: _is_card(s["value"])),
        F.filter(matches(text, PHONE, "phone", r"\+[0-9]"), lambda s: _is_phone(s["value"])),
    )


def loose_spans(text: Column) -> Column:
    """Candidates of the generators; they may overlap strict spans and each other."""
    return F.concat(matches(text, LOOSE_EMAIL, "email", "@"), matches(text, LOOSE_NUMBER, "number", r"[0-9](?:[ ()./-]{0,3}[0-9]){6}"))


def _is_national(value: Column) -> Column:
    return value.rlike(NATIONAL_PHONE) & ~value.rlike(OCTETS)


def _follows_word(span: Column) -> Column:
    return F.when(span["kind"] == "email", span["before"].rlike(_MAIL_WORD)).otherwise(span["before"].rlike(_NUMBER_WORD))


#: Features of a candidate: name -> (number of values, value from 0).
FEATURES = {
    "email": (3, lambda s: F.when(s["kind"] != "email", 0).when(s["value"].rlike(ANY_EMAIL), 2).otherwise(1)),
    "digits": (24, lambda s: F.least(F.lit(23), F.char_length(_digits(s["value"])))),
    "plus": (2, lambda s: s["value"].startswith("+").cast("int")),
    "dots": (5, lambda s: F.least(F.lit(4), F.char_length(F.regexp_replace(s["value"], r"[^.]", "")))),
    "grouped": (3, lambda s: F.when(_is_national(s["value"]), 2).otherwise(s["value"].rlike(r"[ ()/-]").cast("int"))),
    "near_word": (2, lambda s: _follows_word(s).cast("int")),
}


def feature_code(span: Column) -> Column:
    """All features of a candidate in one small number (under 5,000 values)."""
    code = F.lit(0)
    for size, value in FEATURES.values():
        code = code * size + value(span)
    return code


def passes_strictly(span: Column) -> Column:
    """Whether a candidate holds what a strict rule accepts."""
    value = span["value"]
    number = value.rlike(OCTETS) | _is_card(value) | (value.startswith("+") & _is_phone(value))
    return F.when(span["kind"] == "email", value.rlike(EMAIL)).otherwise(number)


def is_example(span: Column) -> Column:
    """Whether a strict rule, the format or the word before speaks for a candidate."""
    return passes_strictly(span) | span["value"].rlike(ANY_EMAIL) | _is_national(span["value"]) | _follows_word(span)


def learned_codes(docs: DataFrame, text_col: str = "text", precision: float = PRECISION) -> list[int]:
    """Feature codes whose candidates are taken for personal data.

    All candidates of the corpus count. A code is taken if at least
    ``precision`` of its own candidates are examples for, however common other
    codes are, or if the boosted trees score it high enough: for addresses and
    numbers apart, from the lowest score on from which at least ``precision``
    are examples for. No candidates, or no examples for, give no codes.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    example = F.coalesce(is_example(F.col("s")), F.lit(False)).cast("double")
    codes = (
        docs.select(F.explode(loose_spans(F.col(text_col))).alias("s"))
        .groupBy(feature_code(F.col("s")).alias("code"), example.alias("label"))
        .agg(F.count("*").cast("double").alias("weight"))
        .coalesce(1)
        .checkpoint()
    )
    if codes.where("label = 1").isEmpty():
        return []
    features, rest = {}, F.col("code")
    for name, (size, _) in reversed(FEATURES.items()):
        features[name] = (rest % size).cast("double")
        rest = F.floor(rest / size)
    table = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(codes.withColumns(features))
    trees = GBTClassifier(maxIter=8, maxDepth=3, maxBins=32, stepSize=0.3, weightCol="weight", seed=1).fit(table)
    scored = trees.transform(table).groupBy("code", (F.col("email") > 0).alias("is_email")).agg(
        F.first(vector_to_array("probability")[1]).alias("score"),
        F.sum("weight").alias("all"),
        F.sum(F.col("weight") * F.col("label")).alias("passed"),
    )
    rows = scored.collect()  # a row per code
    taken = {row["code"] for row in rows if row["passed"] >= precision * row["all"]}
    for is_email in (False, True):
        ranked = sorted((row for row in rows if row["is_email"] == is_email), key=lambda r: (-r["score"], r["code"]))
        seen = right = 0.0
        for i, row in enumerate(ranked):
            seen, right = seen + row["all"], right + row["passed"]
            if right >= precision * seen and (i + 1 == len(ranked) or ranked[i + 1]["score"] < row["score"]):
                taken |= {r["code"] for r in ranked[: i + 1]}
    return sorted(taken)


def with_spans(docs: DataFrame, text_col: str = "text", precision: float = PRECISION) -> DataFrame:
    """``docs`` in a struct column ``doc``, with the arrays strict_spans and added_spans.

    Spans hold kind, start, end (code points, end exclusive), value and the
    text before. Added spans are candidates of the learned codes that no
    strict span overlaps. A null or empty text has none. Columns of any name
    may be in ``docs``, and rows may repeat.
    """
    text = F.coalesce(F.col(f"doc.{text_col}"), F.lit(""))
    rows = docs.select(F.struct("*").alias("doc"))
    codes = learned_codes(docs, text_col, precision)
    found = rows.select("doc", strict_spans(text).alias("strict_spans"), loose_spans(text).alias("loose"))
    if codes:
        accepted = F.filter("loose", lambda s: feature_code(s).isin(codes))
        apart = F.filter(
            accepted,
            lambda s: ~F.exists("strict_spans", lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"])),
        )
    else:
        apart = F.array().cast(_SPANS)
    return found.select("doc", "strict_spans", apart.alias("added_spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first stands for all."""

    def step(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        between = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        more = F.array(between, F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">")))
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(done["parts"], more)).otherwise(done["parts"]).alias("parts"),
        )

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(
            ordered, start, step,
            lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.char_length(text))),
        )
    )
