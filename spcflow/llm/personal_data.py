"""Personal data in text: patterns propose, checksums confirm, nearby words adjust.

Kinds and what confirms them:

- email: the pattern alone;
- ip: four numbers of at most 255;
- card: 14 to 19 digits that pass the Luhn check;
- phone: 10 to 15 digits after a plus sign;
- iban: as many characters as its country's account numbers have (15 to 34 if the country isn't
  listed) that pass the mod-97 check;
- secret: 20 or more characters of a key or access token, letters and digits mixed, beside a word
  that says so. Alone such a run may be any identifier.

Every match has a score, which words nearby raise; it counts from ``LEAST_SCORE`` on.

Matches of one kind are the leftmost ones that do not overlap; a match that is not
confirmed is dropped and not tried again from a later start. A NULL text holds nothing.

Everything is a built-in column function. Texts are split at the matches of each pattern,
and running sums of the lengths give the positions, so only matches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Country codes by the length of their account numbers.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST",
    26: "DZ|IR|IS|TR",
    27: "BI|CF|CG|CM|DJ|FR|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
IBAN_COUNTRIES = "|".join(IBAN_LENGTHS.values())
# A code that isn't listed may have any length, up to where a listed one begins.
IBAN_FORMS = [f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, codes in IBAN_LENGTHS.items()] + [
    rf"(?!{IBAN_COUNTRIES})[A-Z]{{2}}[0-9]{{2}}(?: ?(?!\b(?:{IBAN_COUNTRIES})[0-9]{{2}})[A-Z0-9]){{11,30}}"]

# Possessive quantifiers and look-behinds keep the search linear; they match what the plain forms do.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(IBAN_FORMS)})\b",
    "secret": r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[A-Za-z0-9_/+-]{20,}+={0,2}+",
}
KINDS = list(PATTERNS)
BASE_KINDS = 4  # the first four kinds; the others come on top
# A cheap test that a text may hold the kind at all.
HINTS = {"email": "@", "ip": ".", "card": None, "phone": "+", "iban": None, "secret": None}
# Lower-case words that make a kind likelier, looked for this near to the match.
CONTEXT = {
    "email": r"\b(?:e-?mail|mail|contact|write|address)\b",
    "ip": r"\b(?:ip|address|host|server|login)\b",
    "card": r"\b(?:card|credit|debit|visa|mastercard|payment|expir\w*)\b",
    "phone": r"\b(?:phone|tel|telephone|call|mobile|fax|whatsapp)\b",
    "iban": r"\b(?:iban|bank|account|konto|cuenta|compte|transfer)\b",
    "secret": r"(?<![a-z])(?:key|apikey|token|secret|password|passwd|credentials?|bearer)(?![a-z])",
}
NEARBY = 40
SCORE = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.8, "secret": 0.5}
CONTEXT_BONUS = 0.1
LEAST_SCORE = 0.55


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    values = F.transform(F.reverse(F.split(digits, "(?<=.)(?=.)")), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def mod97(code: Column) -> Column:
    """Whether an account number, its first four characters moved to the end and letters read
    as 10 to 35, leaves 1 when divided by 97."""
    plain = F.replace(code, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4))
    value = F.transform(F.split(moved, "(?<=.)(?=.)"), lambda c: F.conv(c, 36, 10).cast("int"))
    return F.aggregate(value, F.lit(0), lambda rest, v: (rest * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1


def is_confirmed(kind: Column, match: Column) -> Column:
    digits = F.when(F.length(match) <= 400, digits_of(match)).otherwise(F.left(digits_of(match), F.lit(20)))
    small = r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return F.when(kind.isin("email", "secret"), True) \
        .when(kind == "ip", match.rlike(small + (r"\." + small[1:]) * 3 + "$")) \
        .when(kind == "card", F.length(digits).between(14, 19) & luhn(F.left(digits, F.lit(19)))) \
        .when(kind == "phone", F.length(digits).between(10, 15)) \
        .otherwise(mod97(match))


def proposals(text: Column, kind: str) -> Column:
    """For every piece between matches: its length, its first and last characters, and the match
    that follows it (NULL after the last one)."""
    pieces, matches = F.split(text, PATTERNS[kind], -1), F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
    found = F.filter(F.zip_with(pieces, matches, lambda piece, match: F.struct(
        F.length(piece).alias("gap"), F.left(piece, F.lit(NEARBY)).alias("head"),
        F.right(piece, F.lit(NEARBY)).alias("tail"), match.alias("match"))), lambda x, i: x["match"].isNotNull() | (i > 0))
    found = F.transform(found, lambda x, i: F.struct(F.lit(kind).alias("kind"), i.alias("i"), x["gap"].alias("gap"),
                                                     x["head"].alias("head"), x["tail"].alias("tail"),
                                                     x["match"].alias("match")))
    hint = HINTS[kind]
    return F.when(F.contains(text, F.lit(hint)), found).otherwise(F.array()) if hint else found


def personal_data_rows(documents: DataFrame) -> DataFrame:
    """Every confirmed span, and one row without a span for each document: row (number of the
    document's row), doc_id, kind, start and end (code points, end exclusive), match, score."""
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                            F.concat(*[proposals(text, k) for k in KINDS]).alias("found")) \
        .select("row", "doc_id", F.explode_outer("found").alias("x")).select("row", "doc_id", "x.*").repartition("row")
    order = Window.partitionBy("row", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.coalesce(F.length("match"), F.lit(0))).over(order)
    near = F.lower(F.concat_ws(" \n ", "tail", F.lead("head").over(order)))
    placed = rows.withColumns({"end": end, "near": near}).withColumn("start", F.col("end") - F.length("match"))
    kind, match = F.col("kind"), F.col("match")
    score = F.coalesce(*[F.when(kind == k, SCORE[k] + F.when(F.col("near").rlike(CONTEXT[k]), CONTEXT_BONUS).otherwise(0.0))
                         for k in KINDS])
    fine = match.isNotNull() & (score >= LEAST_SCORE) & is_confirmed(kind, match)
    return placed.select("row", "doc_id", *[F.when(fine, c).alias(n) for n, c in (
        ("kind", kind), ("start", F.col("start")), ("end", F.col("end")), ("match", match), ("score", score))])


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Confirmed spans of all documents: doc_id, kind, start, end, match, score."""
    return personal_data_rows(documents).where("kind is not null").drop("row")


def summarise_personal_data(documents: DataFrame) -> DataFrame:
    """Per document the number of spans of the four base kinds, the digest of their list, the
    list of all spans, each written kind:start:end and ordered by start, then kind, and the
    highest score among them (0 without any)."""
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    spans = F.sort_array(F.collect_list(F.when(F.col("kind").isNotNull(), F.struct("start", place.alias("place"), "kind", "end"))))
    counts = [F.count(F.when(F.col("kind") == k, 1)).alias(f"n_{k}") for k in KINDS[:BASE_KINDS]]

    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    grouped = personal_data_rows(documents).groupBy("row", "doc_id").agg(
        *counts, spans.alias("found"), F.coalesce(F.max("score"), F.lit(0.0)).alias("top_score"))
    base = F.filter("found", lambda x: x["place"] <= BASE_KINDS)
    return grouped.select("doc_id", *[f"n_{k}" for k in KINDS[:BASE_KINDS]], F.sha2(listed(base), 256).alias("base_sha256"),
                          listed(F.col("found")).alias("spans"), "top_score")


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in every document."""
    return summarise_personal_data(spark.read.parquet(f"{root}/documents.parquet"))
