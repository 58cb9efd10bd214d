"""Quality rules whose cutoffs come from labelled documents with a guaranteed limit on false rejections.

Every rule is a measure of the text; documents above its cutoff are rejected. For each stratum (a language) and rule,
the clean labelled documents say how many may be lost: the largest count k for which k or fewer losses among n would
have a probability of at most `risk` if the true loss were `loss` (an exact binomial bound). `risk` is divided over all
strata and rules (Bonferroni) and `loss` over the rules, so with probability 1 - risk no stratum loses more than
`loss` of its clean documents to all its rules together. Everything is a DataFrame expression.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripgrid.llm.tables import read_table, saved, words_of

SYMBOLS = r"[#*$%&|<>]"
#: Measures by rule; a document is rejected where one is at or above the cutoff. Rounded, so that cutoffs are few.
RULES = {
    "symbols_per_word": lambda: F.col("n_symbols") / F.col("n_words"),
    "repeated_words": lambda: F.col("n_repeat_words") / F.col("n_words"),
    "repeated_lines": lambda: F.col("n_dup_lines") / F.col("n_lines"),
    "long_words": lambda: F.col("word_chars") / F.col("n_words"),
    "short_words": lambda: -F.col("word_chars") / F.col("n_words"),
}
DIGITS = 2
#: A cutoff must reject so many bad labelled documents for each clean one.
BAD_PER_CLEAN = 4


COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words (all long) to documents.

    n_lines are lines with a word, n_dup_lines those equal to an earlier one. n_repeat_words are words in windows of
    three words that occur twice or more in the text. Null text counts as empty. Columns of these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")
    read = docs.select(
        F.struct(*[c for c in docs.columns if c not in COUNTS]).alias("_doc"), words_of(F.col(text)).alias("_words"),
        lines.alias("_lines"), (F.size(F.split(body, SYMBOLS)) - 1).alias("n_symbols"),
    )
    windows = F.greatest(F.size("_words") - 2, F.lit(0))
    triples = F.slice(
        F.arrays_zip(
            F.col("_words").alias("a"),
            F.slice("_words", F.lit(2), windows + 1).alias("b"),
            F.slice("_words", F.lit(3), windows).alias("c"),
        ),
        F.lit(1),
        windows,
    )
    # The start of the window's hash above its position in one number: sorting brings equal windows together.
    bits = F.length(F.bin(F.size("_words")))
    keyed = F.transform(triples, lambda t, i: F.call_function("shiftleft", F.xxhash64(t), F.col("_bits")).bitwiseOR(i.cast("long")))
    read = read.withColumn("_bits", bits).withColumn("_keys", F.sort_array(keyed))

    def window_hash(key: Column) -> Column:
        return F.call_function("shiftrightunsigned", key, F.col("_bits"))

    def repeated(key: Column, i: Column) -> Column:
        before, after = window_hash(F.get("_keys", i - 1)), window_hash(F.get("_keys", i + 1))
        return F.coalesce(window_hash(key) == before, F.lit(False)) | F.coalesce(window_hash(key) == after, F.lit(False))

    mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1
    starts = F.transform(F.filter("_keys", repeated), lambda key: key.bitwiseAND(mask).cast("int"))
    # In long texts other windows can have the same hash, so these few are compared word by word.
    alike = F.transform(starts, lambda i: F.struct(*[F.get("_words", i + k).alias(f"word{k}") for k in range(3)], i.alias("start")))
    read = read.withColumn("_alike", F.sort_array(alike))

    def same(window: Column, other: Column) -> Column:
        return F.coalesce(reduce(Column.__and__, [window[f"word{k}"] == other[f"word{k}"] for k in range(3)]), F.lit(False))

    equal = F.filter("_alike", lambda w, i: same(w, F.get("_alike", i - 1)) | same(w, F.get("_alike", i + 1)))
    starts = F.transform(equal, lambda w: w["start"])
    covered = F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2))))
    return read.select(
        "_doc.*",
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(covered).cast("long").alias("n_repeat_words"),
    )


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def log_factorial(n: Column) -> Column:
    """Natural logarithm of n!, by Stirling's series from n + 8 downwards."""
    x = n + F.lit(8.0)
    series = x * F.log(x) - x + F.log(x * F.lit(2 * math.pi)) / 2 + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    steps = F.lit(1.0)
    for k in range(1, 9):
        steps = steps * (n + F.lit(float(k)))
    return series - F.log(steps)


def allowed_losses(groups: DataFrame, loss: float, risk: Column) -> DataFrame:
    """Add allowed to a frame with a column n: the largest k with P(Binomial(n, loss) <= k) <= risk, or -1.

    Only counts up to the mean and at most 40 standard deviations below it are summed; the rest is below 1e-300.
    """
    mean, spread = F.col("n") * loss, F.sqrt(F.col("n") * loss * (1 - loss)) * 40
    counts = F.sequence(F.greatest(F.lit(0), F.floor(mean - spread)).cast("long"), F.floor(mean).cast("long"))
    log_p = (
        log_factorial(F.col("n")) - log_factorial(F.col("_k")) - log_factorial(F.col("n") - F.col("_k"))
        + F.col("_k") * math.log(loss) + (F.col("n") - F.col("_k")) * math.log1p(-loss)
    )
    keys = groups.columns
    running = Window.partitionBy(*keys).orderBy("_k").rowsBetween(Window.unboundedPreceding, 0)
    tails = groups.withColumn("_risk", risk).withColumn("_k", F.explode(counts)).withColumn("_tail", F.sum(F.exp(log_p)).over(running))
    return tails.groupBy(*keys).agg(F.coalesce(F.max(F.when(F.col("_tail") <= F.col("_risk"), F.col("_k"))), F.lit(-1)).alias("allowed"))


def fit_cutoffs(labelled: DataFrame, loss: float = 0.05, risk: float = 0.1) -> DataFrame:
    """Cutoffs by stratum and rule from labelled documents that passed the base rules.

    labelled has stratum, clean (boolean) and the counts of text_counts. Among the cutoffs that lose no more clean
    documents than allowed, the one with the best balance of bad and clean rejections is taken; a rule that has none
    worth its losses, or too few labelled documents for the guarantee, gets no row. Returns stratum and one column per
    rule, null where a stratum has no cutoff.
    """
    measures = F.array(*[F.struct(F.lit(name).alias("rule"), F.round(rule(), DIGITS).alias("value")) for name, rule in RULES.items()])
    long = labelled.select("stratum", "clean", F.inline(measures))
    bins = long.groupBy("stratum", "rule", "value").agg(
        F.count_if("clean").alias("clean"), F.count_if(~F.col("clean")).alias("bad")
    )
    groups = bins.groupBy("stratum", "rule").agg(F.sum("clean").alias("n"))
    tests = F.count("*").over(Window.partitionBy(F.lit(0)))
    groups = groups.withColumn("tests", tests)
    allowed = allowed_losses(groups, loss / len(RULES), F.lit(risk) / F.col("tests")).drop("n", "tests")
    above = Window.partitionBy("stratum", "rule").orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, 0)
    sums = bins.select("stratum", "rule", "value", F.sum("clean").over(above).alias("lost"), F.sum("bad").over(above).alias("caught"))
    gain = F.col("caught") - BAD_PER_CLEAN * F.col("lost")
    same = allowed["stratum"].eqNullSafe(sums["stratum"]) & (allowed["rule"] == sums["rule"])
    chosen = (
        sums.join(allowed, same).where((F.col("lost") <= F.col("allowed")) & (gain > 0))
        .groupBy(sums["stratum"], sums["rule"]).agg(F.max_by("value", F.struct(gain, "value")).alias("cutoff"))
    )
    return chosen.groupBy("stratum").pivot("rule", list(RULES)).agg(F.first("cutoff"))


def judge_documents(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang", key: str = "doc_id", text: str = "text",
    loss: float = 0.05, risk: float = 0.1, keep_text: bool = True,
) -> DataFrame:
    """Add the counts of text_counts, base_failed, failed_rules and kept to documents.

    labels has key and quality (1 for clean, 0 for bad; several labels of a key count as the lowest). Every labelled
    document that passes the base rules helps to set the cutoffs; without labels only the base rules hold. A null
    stratum is a stratum of its own. Columns of the new names are replaced; keep_text=False leaves the text out.
    """
    new = [*COUNTS, "base_failed", "failed_rules", "kept"]
    counted = text_counts(docs.select(F.struct(*[c for c in docs.columns if c not in new and (keep_text or c != text)]).alias("_own"), F.col(key).alias("_key"), F.col(stratum).alias("stratum"), F.col(text).alias("_text")), "_text")
    measured = saved(counted.drop("_text").withColumn("base_failed", base_failed()))
    clean = labels.where(F.col("quality").isin(0, 1)).groupBy(F.col(key).alias("_key")).agg((F.min("quality") == 1).alias("clean"))
    cutoffs = saved(fit_cutoffs(measured.where(~F.col("base_failed")).drop("_own").join(clean, "_key"), loss, risk))
    cutoffs = cutoffs.withColumnsRenamed({name: f"_{name}" for name in RULES})
    failed = F.array_compact(
        F.array(*[F.when(F.round(rule(), DIGITS) >= F.col(f"_{name}"), F.lit(name)) for name, rule in RULES.items()])
    )
    failed = F.when(F.col("base_failed"), F.array().cast("array<string>")).otherwise(failed)
    judged = measured.join(cutoffs, measured["stratum"].eqNullSafe(cutoffs["stratum"]), "left")
    judged = judged.select("_own.*", *COUNTS, "base_failed", failed.alias("failed_rules"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document, with cutoffs learned from all labels."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return judge_documents(docs.select("doc_id", "lang", "text"), labels, keep_text=False).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules"
    )
