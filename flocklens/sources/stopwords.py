"""Stop lists for the topic jobs.

The file holds one word per line and is untidy as read from disk (carriage
returns, capitals, blanks, repeats).  The topic jobs add fixed feed-noise
words to it, in two variants: one for per-community models and one for the
whole-corpus model.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Feed-noise words that both topic jobs add to the stop-word file.
FEED_NOISE_WORDS = (
    "article writes entry soon wait open meet link really look need post click check "
    "tweet date udel said tell want come think read watch share free twitter know just "
    "newsgroup line like does going make thanks didn http https follow retweet"
).split()

# Extra words of each variant: "community" for per-community topics,
# "corpus" for the topics of the whole corpus.
VARIANT_WORDS = {
    "community": ["ctto"],
    "corpus": ["today", "turn"],
}

# A stop list becomes a literal hash set inside the token filter; anything
# larger than this is not a stop list.
MAX_STOPWORDS = 100_000


def load_stopwords(words: DataFrame) -> DataFrame:
    """Clean set of lower-case words: trimmed (CR included), empties dropped."""
    cleaned = F.lower(F.regexp_replace(F.col("word"), r"^\s+|\s+$", ""))
    return words.select(cleaned.alias("word")).where(F.col("word") != "").distinct()


def read_stopword_file(spark: SparkSession, path: str) -> DataFrame:
    """A plain text stop-word file, one word per line, as a ``word`` column."""
    return spark.read.text(path).select(F.col("value").alias("word"))


def extend_stopwords(words: DataFrame) -> DataFrame:
    """``(variant, word)``: the file's words plus the fixed words of each variant."""
    spark = words.sparkSession
    base = load_stopwords(words)
    extra = spark.createDataFrame(
        [(v, w) for v, ws in VARIANT_WORDS.items() for w in FEED_NOISE_WORDS + ws],
        "variant string, word string",
    )
    per_variant = [base.select(F.lit(v).alias("variant"), "word") for v in VARIANT_WORDS]
    return reduce(DataFrame.unionByName, per_variant, extra).distinct()


def stopword_set(words: DataFrame, variant: str) -> list[str]:
    """The words of one variant as a driver-side list, after a size check.

    The stop list is a fixed-size file, not data that grows with the feed;
    the check keeps it that way.
    """
    if variant not in VARIANT_WORDS:
        raise ValueError(f"unknown stop list variant {variant!r}")
    base = load_stopwords(words)
    n = base.count()
    if n > MAX_STOPWORDS:
        raise ValueError(f"stop list has {n} words, more than {MAX_STOPWORDS}")
    file_words = [r.word for r in base.collect()]
    return sorted(set(file_words) | set(FEED_NOISE_WORDS) | set(VARIANT_WORDS[variant]))
