"""Quality rules as a ledger of bits.

Every rule is evaluated once per document.  The ledger keeps what was measured
and one bit per failed rule; a policy is a named choice of rules that is applied
to the bits afterwards.  Changing a policy, or asking what a single rule costs,
therefore never reads the texts again.

Words are runs of characters other than space, tab and line breaks.  A null text
measures like an empty one.  Repeated rows are judged one by one and alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8  # words in the windows that count as repeated
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_upper_words", "n_exclaims", "n_echoes",
)


def repeated_words(words: list[bytes]) -> int:
    """Words inside any window of eight words that occurs twice or more in the text.

    Windows are told apart by a 64-bit hash.
    """
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    windows = np.zeros(n, np.int64)
    for i in range(WINDOW):
        windows = windows * 6364136223846793005 + hashes[i : i + n]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    starts = np.union1d(order[1:][same], order[:-1][same])
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one whole text."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        sum(len(w) > 1 and w.isupper() for w in words),
        text.count("!"),
        sum(a == b for a, b in zip(words, words[1:])),
    )


def measurements(text: Column) -> Column:
    """A struct of all measurements of a text column, taken in one pass."""

    @F.arrow_udf(", ".join(f"{m} long" for m in MEASURES))
    def measured(texts: pa.Array) -> pa.Array:
        rows = [measure(t) for t in texts.to_pylist()]
        columns = np.array(rows, np.int64).reshape(-1, len(MEASURES)).T
        return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], list(MEASURES))

    # Not to be evaluated again for each field or filter that uses it.
    return measured.asNondeterministic()(text)


def rules() -> dict[str, Column]:
    """Rule name to its failure condition on the measurements; bit i belongs to rule i."""
    n = F.col("n_words")
    return {
        "too_few_words": n < 20,
        "repeated_passages": 100 * F.col("n_repeat_words") > 30 * n,
        "many_symbols": 100 * F.col("n_symbols") > 10 * n,
        "repeated_lines": 100 * F.col("n_dup_lines") > 30 * F.col("n_lines"),
        "shouting": 100 * F.col("n_upper_words") > 30 * n,
        "many_exclaims": 100 * F.col("n_exclaims") > 30 * n,
        "echoed_words": 100 * F.col("n_echoes") > 20 * n,
        "long_words": F.col("word_chars") > 15 * n,
    }


BASE_RULES = ("too_few_words", "repeated_passages")

# A policy rejects a document that fails any of its rules.
POLICIES = {
    "base": BASE_RULES,
    "2024-1": (*BASE_RULES, "many_symbols", "shouting", "echoed_words"),
    "2024-2": (*BASE_RULES, "many_symbols", "shouting", "many_exclaims", "echoed_words", "long_words"),
}
CURRENT_POLICY = "2024-2"


def policy_mask(policy: str) -> int:
    names = list(rules())
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def rejects(policy: str, bits: Column | str = "failed_rules") -> Column:
    """Whether a policy rejects a document, given its failure bits."""
    bits = F.col(bits) if isinstance(bits, str) else bits
    return bits.bitwiseAND(F.lit(policy_mask(policy)).cast("long")) != 0


def failure_bits() -> Column:
    bits = [F.when(failed, F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, failed in enumerate(rules().values())]
    out = bits[0]
    for bit in bits[1:]:
        out = out.bitwiseOR(bit)
    return out


def rule_ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, all measurements and ``failed_rules``, a bit per failed rule."""
    measured = docs.select(F.col(key), measurements(F.col(text)).alias("m"))
    return measured.select(key, "m.*").withColumn("failed_rules", failure_bits())


def ablation(ledger: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """What each rule of a policy costs: documents failing it, and those rejected by nothing else.

    Documents are first counted per distinct bit pattern, so the rest of the
    work doesn't depend on their number.
    """
    mask = policy_mask(policy)
    patterns = (
        ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask).cast("long")).alias("bits"))
        .agg(F.count(F.lit(1)).alias("docs"))
    )
    chosen = [(name, 1 << i) for i, name in enumerate(rules()) if mask >> i & 1]
    each = patterns.select("*", F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(b).cast("long").alias("bit")) for n, b in chosen])).alias("r"))
    return each.groupBy("r.rule").agg(
        F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("docs"))), F.lit(0)).alias("failing"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("docs"))), F.lit(0)).alias("rejected_only_by_it"),
    )


def keep_good(docs: DataFrame, policy: str = CURRENT_POLICY, text: str = "text") -> DataFrame:
    """The documents that a policy accepts, with their own columns only."""
    columns = [F.col(f"d.`{c}`") for c in docs.columns]
    judged = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("d"), measurements(F.col(f"`{text}`")).alias("m"))
    return judged.select("d", "m.*").where(~rejects(policy, failure_bits())).select(*columns)
