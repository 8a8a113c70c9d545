"""Finds personal data with column functions alone.

Regular expressions propose spans, check sums confirm card and bank account
numbers, and words near a span raise or lower its score.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flocklens.llm.secret_scan import span_count, span_list
from flocklens.sources.tables import read_table

# Countries by the length of their account numbers, blanks not counted.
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
    27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
# Kinds in the order in which spans with the same start are listed.  A match starts where the last one
# ended or where its run of characters starts, so that a long run is tried once, not at every position;
# possessive quantifiers (++) keep long matches from recursing.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # As long as the country's numbers are, so that words and digits after one don't count as part of it.
    "iban": r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:"
    + "|".join(rf"(?:{codes})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, codes in IBAN_LENGTHS.items()) + r")(?![A-Za-z0-9])",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
BASE_KINDS = ("email", "ip", "card", "phone")
# Texts without this character have no match; the search is skipped.
NEEDS = {"email": "@", "ip": ".", "phone": "+", "national_id": "-"}
# Words within CONTEXT characters of a span that speak for or against it.
CONTEXT = 40
FOR = {
    "email": "mail|contact|write", "ip": "address|host|server|login", "card": "card|visa|credit|payment",
    "phone": "phone|call|tel|mobile|fax", "iban": "iban|account|bank|transfer", "national_id": "ssn|social|security|tax|insurance",
}
AGAINST = "example|sample|version|isbn|order|part"
START_SCORE = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "national_id": 0.4}
# Spans of the kinds without a fixed definition count from this score on.
REPORT_FROM = 0.5


def _proposals(text: Column, kind: str) -> Column:
    """Every match with the length of the text between it and the one before, and the text around it."""
    pattern = F.lit(PATTERNS[kind])
    between = F.split(text, PATTERNS[kind], -1)
    rows = F.arrays_zip(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("m"), between.alias("a"),
        F.slice(between, 2, F.greatest(F.size(between) - 1, F.lit(0))).alias("b"),
    )
    found = F.transform(rows, lambda r: F.struct(
        F.lit(kind).alias("kind"), r["m"].alias("value"), F.length(r["a"]).alias("gap"),
        F.concat_ws(" ", F.right(r["a"], F.lit(CONTEXT)), F.left(r["b"], F.lit(CONTEXT))).alias("near"),
    ))
    found = F.filter(found, lambda r: r["value"].isNotNull())
    return F.when(F.contains(text, F.lit(NEEDS[kind])), found) if kind in NEEDS else found


def _luhn(digits: Column) -> Column:
    """Whether the digits pass: from the right, every second one is doubled and its digits summed."""
    numbers = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda c: c != ""), lambda c: F.ascii(c) - 48)
    doubled = F.transform(numbers, lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda s, d: s + d) % 10 == 0


def _mod_97(iban: Column) -> Column:
    """Whether an account number leaves 1 modulo 97, its first four characters moved last and letters read as 10 to 35."""
    compact = F.replace(iban, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))
    value = lambda c: F.when(c.between("0", "9"), c.cast("int")).otherwise(F.ascii(c) - 55)
    rest = F.aggregate(F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0), lambda s, c: (s * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97)
    return rest == 1


def _is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)
    small_parts = F.forall(F.split(value, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))).between(0, 3) & (F.right(p, F.lit(9)).try_cast("int") <= 255))
    return (
        F.when(kind == "ip", small_parts).when(kind == "card", F.when(n.between(14, 19), _luhn(digits)).otherwise(False))
        .when(kind == "phone", n.between(10, 15)).when(kind == "iban", _mod_97(value)).otherwise(True)
    )


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, spans)`` for every row of ``docs``: spans of ``kind, start, end, value, score``.

    Positions are code points with exclusive ends.  A null or empty text has no
    spans.  Repeated rows and rows without an id keep their own result row;
    other columns are ignored.  Only matches travel between tasks, never texts.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    numbered = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.monotonically_increasing_id().alias("row"))
    proposals = numbered.select(
        "id", "row",
        F.posexplode_outer(F.concat(*[F.coalesce(_proposals(F.col("text"), k), F.array()) for k in PATTERNS])).alias("pos", "p"),
    )
    so_far = Window.partitionBy("row", "p.kind").orderBy("pos")
    kind, value = F.col("p.kind"), F.col("p.value")
    order = F.array_position(F.array(*map(F.lit, PATTERNS)), kind)
    by_kind = lambda values: F.element_at(F.create_map(*[F.lit(x) for kv in values.items() for x in kv]), kind)
    near = F.lower("p.near")
    score = by_kind(START_SCORE) + F.when(near.rlike(rf"\b(?:{AGAINST})\b"), -0.2).otherwise(0.0)
    for k, words in FOR.items():
        score = score + F.when((kind == k) & near.rlike(rf"\b(?:{words})"), 0.2).otherwise(0.0)
    placed = proposals.withColumn("end", F.sum(F.col("p.gap") + F.length("p.value")).over(so_far).cast("int")).withColumn("score", F.round(score, 2))
    real = kind.isNotNull() & _is_valid(kind, value) & (kind.isin(*BASE_KINDS) | (F.col("score") >= REPORT_FROM))
    span = F.struct((F.col("end") - F.length(value)).alias("start"), order.alias("order"), "end", kind.alias("kind"), value.alias("value"), "score")
    spans = F.transform(F.sort_array(F.collect_list(F.when(real, span))), lambda s: F.struct(*[s[c].alias(c) for c in ("kind", "start", "end", "value", "score")]))
    return placed.groupBy("row").agg(F.first("id").alias(id_col), spans.alias("spans")).drop("row")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the personal data in every document, with a digest of the plain kinds' spans."""
    found = personal_data(read_table(spark, root, "documents"))
    return found.select(
        "doc_id", *[span_count("spans", k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(span_list("spans", BASE_KINDS), 256).alias("base_sha256"), span_list("spans").alias("spans"),
    )
