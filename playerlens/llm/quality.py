"""Quality rules judged for whole hosts, in SQL functions only.

Each document is measured and tested against simple rules. A host (the site or
feed that documents come from) is rejected when too many of its documents fail:
its share of failures is first shrunk towards that of all hosts with a beta
prior fitted to the hosts themselves, so a few bad documents don't condemn a
small host. Documents of rejected hosts go, whatever their own measures.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerlens.llm.tables import written

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, not once per use."""
    return F.transform(F.array(value), body)[0]


def repeat_words(words: Column) -> Column:
    """Words that lie in three-word windows found twice or more in the text.

    A window is one long: its hash with the low bits replaced by its place.
    Sorted, equal windows are neighbours, whose words are then compared."""
    n = F.size(words) - 2

    def covered(bits: Column) -> Column:
        mask = F.pow(F.lit(2), bits).cast("long") - 1

        def with_mask(mask: Column) -> Column:
            window = F.transform(
                F.sequence(F.lit(0), n - 1),
                lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("long")),
            )

            def equal(a: Column, b: Column) -> Column:
                i, j = (x.bitwiseAND(mask).cast("int") for x in (a, b))
                same = a.bitwiseXOR(b) <= mask
                same &= a.bitwiseXOR(b) >= 0
                for k in range(3):
                    same &= F.get(words, i + k) == F.get(words, j + k)
                return F.coalesce(same, F.lit(False))

            def places(ordered: Column) -> Column:
                found = F.filter(ordered, lambda x, k: equal(x, F.get(ordered, k - 1)) | equal(x, F.get(ordered, k + 1)))
                return F.sort_array(F.transform(found, lambda x: x.bitwiseAND(mask).cast("int")))

            return let(
                let(F.sort_array(window), places),
                lambda at: F.aggregate(
                    F.transform(at, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - p, F.lit(3)))), F.lit(0), lambda a, b: a + b
                ),
            )

        return let(mask, with_mask)

    return F.when(n < 2, 0).otherwise(let(F.ceil(F.log2(n + 1)).cast("int"), covered))


def measured(docs: DataFrame) -> DataFrame:
    """Add the measures of :data:`MEASURES` for every whole text, as longs."""
    text = F.coalesce(F.col("text"), F.lit(""))
    outside = F.length(F.translate(text, SPACE, ""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.length(F.translate(x, SPACE, "")) > 0)
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    found = let(words, lambda w: F.struct(F.size(w).alias("n"), repeat_words(w).alias("repeated")))
    values = {
        "word_chars": outside,
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
    }
    return (
        docs.drop(*MEASURES)
        .withColumns({"_words": found, **{k: v.cast("long") for k, v in values.items()}})
        .withColumns({"n_words": F.col("_words.n").cast("long"), "n_repeat_words": F.col("_words.repeated").cast("long")})
        .drop("_words")
    )


def rules() -> dict[str, Column]:
    """The rules by name; true means that the document fails."""
    n = F.col("n_words")
    return {
        "base": (n < 50) | (100 * F.col("n_repeat_words") > 50 * n),
        "symbols": F.col("n_symbols") > n,
        "word_length": (F.col("word_chars") > 20 * n) | (F.col("word_chars") < 2 * n),
        "repeated_lines": 5 * F.col("n_dup_lines") > n,
    }


def judged_by_host(docs: DataFrame, host: str = "source", most_failures: float = 0.6) -> DataFrame:
    """Measures of every document, ``base_failed`` and ``kept``.

    A document is kept if it passes the base rule and its host isn't rejected.
    A host is rejected when its shrunk share of failures of any one rule
    exceeds ``most_failures``. Rows without a host are judged alone; null
    texts have no words and fail. Rows keep their doc_id and host only."""
    failed = rules()
    docs = written(measured(docs.select("doc_id", F.col(host).alias("_host"), "text")).drop("text"), "quality")
    hosts = (
        docs.where(F.col("_host").isNotNull())
        .groupBy("_host")
        .agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(c).alias(r) for r, c in failed.items()])
    )
    # One row: mean and variance over hosts of the share of failures, by rule.
    moments = hosts.agg(*[f(F.col(r) / F.col("_n")).alias(f"{r}_{k}") for r in failed for k, f in (("mean", F.avg), ("var", F.var_samp))]).first()
    rejected = F.lit(False)
    for r in failed:
        mean, var = moments[f"{r}_mean"] or 0.0, moments[f"{r}_var"] or 0.0
        # Method of moments; at least one document's worth of prior.
        weight = max(1.0, mean * (1 - mean) / var - 1) if var else 100.0
        rejected |= (F.col(r) + F.lit(weight * mean)) / (F.col("_n") + F.lit(weight)) > most_failures
    verdict = hosts.select("_host", rejected.alias("_rejected"))
    return (
        docs.join(verdict, "_host", "left")
        .withColumn("base_failed", failed["base"])
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(F.col("_rejected"), F.lit(False)))
        .select("doc_id", F.col("_host").alias(host), *MEASURES, "base_failed", "kept")
    )
