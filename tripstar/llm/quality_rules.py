"""Judge documents by rules whose thresholds follow the data.

How long words are, how many symbols stand among them and how many lines repeat
depends on the language and the source. A quantile sketch of each measure is
kept for every language and source; merged, they give those of the language. The
quartiles that count for a source lie between its own and its language's, the
nearer to its own the more documents it has. A document is rejected when a
measure lies far outside them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.llm.common import stored

SPACE = r"[\x20\x09-\x0D]"
BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
# A document with fewer words, or with a larger share of its words in repeated windows, fails at once.
FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# The quartiles of a language weigh as much as this many documents of the source.
LANGUAGE_WEIGHT = 10
# How many times the spread of a group's middle half a measure may lie beyond its quartiles.
FENCE = 5.0


@dataclass(frozen=True)
class Measure:
    """A ratio of two counts. Differences up to ``tolerance`` from the quartiles are never held against a document."""

    name: str
    part: str
    whole: str
    tolerance: float


MEASURES = (
    Measure("word_length", "word_chars", "n_words", 2.0),
    Measure("symbols_per_word", "n_symbols", "n_words", 0.2),
    Measure("repeated_lines", "n_dup_lines", "n_lines", 0.35),
)


def count_characters(text: Column, characters: str) -> Column:
    # Faster than translate(), which looks up each character of the text.
    rest = reduce(lambda left, character: F.replace(left, F.lit(character), F.lit("")), characters, text)
    return F.length(text) - F.length(rest)


def with_counts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as ``row``, with ``lang``, ``source`` and the counts that the rules need."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, f"{SPACE}+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    split = docs.select(F.struct("*").alias("row"), "lang", "source", text.alias("text"), words.alias("words"), lines.alias("lines"))
    return split.select(
        "row",
        "lang",
        "source",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count_characters(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    )


def with_repeated_words(counted: DataFrame) -> DataFrame:
    """``words`` replaced by ``n_repeat_words``: how many of them lie in a window
    of three words that occurs again. Windows are compared by 64-bit hashes."""
    following = [F.slice("words", first, F.size("words") + 1) for first in (2, 3)]
    hashes = F.slice(F.transform(F.arrays_zip("words", *following), lambda window: F.xxhash64(window)), 1, F.greatest(F.size("words") - 2, F.lit(0)))
    hashed = counted.withColumn("hashes", hashes).drop("words")
    # Only texts with a repeated window are sorted; the others have a null from here on.
    placed = F.sort_array(F.transform("hashes", lambda hash, place: F.struct(hash.alias("hash"), place.alias("place"))))
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    placed = hashed.withColumn("windows", F.when(repeats, placed)).drop("hashes")

    def place_if_repeated(window: Column, i: Column) -> Column:
        same = [F.get("windows", i + step)["hash"].eqNullSafe(window["hash"]) for step in (-1, 1)]
        return F.when(same[0] | same[1], window["place"])

    places = placed.withColumn("places", F.sort_array(F.array_compact(F.transform("windows", place_if_repeated)))).drop("windows")
    # A window adds three words, or fewer if the next repeated window begins before its end.
    new_words = F.transform("places", lambda place, i: F.coalesce(F.least(F.get("places", i + 1) - place, F.lit(3)), F.lit(3)))
    total = F.aggregate(new_words, F.lit(0).cast("long"), lambda sum_, more: sum_ + more)
    # explode() keeps later filters above this point. Below it they would repeat the steps above for every window.
    return places.withColumn("n_repeat_words", F.explode(F.array(F.coalesce(total, F.lit(0))))).drop("places")


def ratio(measure: Measure) -> Column:
    return F.try_divide(F.col(measure.part), F.col(measure.whole))


def thresholds(docs: DataFrame) -> DataFrame:
    """For each ``lang`` and ``source`` the least and the greatest value that each
    measure may have, from sketches of all documents long enough to be judged."""
    sketches = [F.kll_sketch_agg_double(ratio(m)).alias(m.name) for m in MEASURES]
    judged = with_counts(docs).where(F.col("n_words") >= FEWEST_WORDS)
    groups = stored(judged.groupBy("lang", "source").agg(F.count("*").alias("documents"), *sketches), "quality-sketches")
    merged = groups.groupBy(F.col("lang").alias("language")).agg(*(F.kll_merge_agg_double(m.name).alias(f"all_{m.name}") for m in MEASURES))
    both = groups.join(merged, F.col("lang").eqNullSafe(F.col("language")))
    own_share = F.col("documents") / (F.col("documents") + LANGUAGE_WEIGHT)
    bounds = []
    for m in MEASURES:
        quartiles = [[F.kll_sketch_get_quantile_double(sketch, F.lit(rank)) for sketch in (m.name, f"all_{m.name}")] for rank in (0.25, 0.75)]
        low, high = (own_share * own + (1 - own_share) * shared for own, shared in quartiles)
        slack = F.greatest(FENCE * (high - low), F.lit(m.tolerance))
        bounds += [(low - slack).alias(f"least_{m.name}"), (high + slack).alias(f"greatest_{m.name}")]
    return both.select(F.col("lang").alias("group_lang"), F.col("source").alias("group_source"), *bounds)


def judge(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` and ``kept``.

    A null or empty text has no words and fails. A null language or source is a
    group like any other, repeated rows are judged alike, and an empty table
    stays empty. Columns of ``docs`` with these names are replaced.
    """
    # Stored, so that Spark knows from the size on disk whether it can send the thresholds to all documents.
    limits = stored(thresholds(docs), "quality-thresholds")
    counted = with_repeated_words(with_counts(docs))
    same_group = F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source"))
    within = F.lit(True)
    for m in MEASURES:
        within &= ratio(m).between(F.col(f"least_{m.name}"), F.col(f"greatest_{m.name}"))
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    results = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    judged = counted.join(limits, same_group, "left").withColumn("base_failed", failed).withColumn("kept", ~failed & F.coalesce(within, F.lit(True)))
    return judged.select(*(F.col(f"row.`{name}`") for name in docs.columns if name not in results), *results)
