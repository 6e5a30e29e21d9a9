"""How the sources of one language differ in their choice of words.

Terms are counted in plain Python: one bytes.translate call lowers A-Z and blanks every separator,
bytes.split cuts the words, and a Counter for each document yields its terms. Everything after that is
sums over (language, source, term), of which only those that occur are kept. All shares are whole
billionths, so results are exact and don't depend on the order of any sum.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.tokens import LOWER_ASCII, pieces
from cinerank.session import scratch_location

#: Letters of any script make terms; every other ASCII character separates them.
_TERM_BYTES = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in LOWER_ASCII)

COUNTED_AT_ONCE = 300_000
#: Cells (source x term) of the tables in which one task compares sources.
CELLS = 250_000
BILLION = 1_000_000_000


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and n_docs (documents with the term).

    A null text, lang or source counts as empty. Each (lang, source) also has a row with a null term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms: dict[tuple[str, str], Counter[bytes]] = defaultdict(Counter)
        with_term: dict[tuple[str, str], Counter[bytes]] = defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in terms.items():
                names = [None, *(t.decode() for t in counts)]
                n, n_docs = [0, *counts.values()], [0, *(with_term[lang, source][t] for t in counts)]
                yield pa.RecordBatch.from_pydict({
                    "lang": [lang] * len(n), "source": [source] * len(n), "term": pa.array(names, pa.string()), "n": n, "n_docs": n_docs,
                })
            terms.clear()
            with_term.clear()

        held = 0
        for batch in batches:
            for text, lang, source in zip(*batch.columns):
                document: Counter[bytes] = Counter()
                for piece in pieces((text.as_py() or "").encode("utf-8", "replace").translate(_TERM_BYTES)):
                    document.update(piece.split())
                group = lang.as_py() or "", source.as_py() or ""
                counts, before = terms[group], len(terms[group])
                for term, n in document.items():
                    counts[term] += n
                with_term[group].update(document.keys())
                held += len(counts) - before
                if held > COUNTED_AT_ONCE:
                    yield from rows()
                    held = 0
        yield from rows()

    counted = docs.select("text", "lang", "source").mapInArrow(count, "lang string, source string, term string, n long, n_docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def _share(n: Column | str, total: Column | str) -> Column:
    """1 + a count's smoothed share in whole billionths; total: all counts plus the number of terms."""
    count = F.col(n) if isinstance(n, str) else n
    return F.call_function("div", (count + 1).cast("decimal(20,0)") * F.lit(BILLION).cast("decimal(10,0)"), F.col(total) if isinstance(total, str) else total) + 1


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _between_sources(counts: DataFrame, sources: DataFrame) -> DataFrame:
    """lang, source, item (another source) and value, summed over all terms of the language.

    The terms of a language are dealt to tables of CELLS cells. Each task compares all sources over the
    terms of one table, absent terms included."""
    tables = F.call_function("div", F.col("n_terms") * F.col("n_sources"), F.lit(CELLS)) + 1
    dealt = counts.withColumn("table", F.pmod(F.xxhash64("term"), tables)).select("lang", "table", "source", "term", "p")
    everyone = sources.withColumn("table", F.explode(F.sequence(F.lit(0).cast("long"), tables - 1))).select("lang", "table", "source", "absent")

    def compare(here: pa.Table, all_sources: pa.Table) -> pa.Table:
        names = all_sources["source"].to_pylist()
        place = {name: i for i, name in enumerate(names)}
        term = here["term"].combine_chunks().dictionary_encode()
        absent = all_sources["absent"].to_numpy()
        shares = np.repeat(absent[:, None], len(term.dictionary), 1)
        source = here["source"].combine_chunks().dictionary_encode()
        row = np.array([place[s] for s in source.dictionary.to_pylist()], np.int64)[source.indices.to_numpy()]
        shares[row, term.indices.to_numpy()] = here["p"].to_numpy()
        values = np.stack([((p - shares) ** 2 // shares).sum(1) for p in shares])
        one, other = np.nonzero(~np.eye(len(names), dtype=bool))
        lang = all_sources["lang"][0].as_py()
        names = pa.array(names, pa.string())
        return pa.table({"lang": pa.array([lang] * len(one), pa.string()), "source": names.take(one), "item": names.take(other), "value": values[one, other]})

    parts = dealt.groupBy("lang", "table").cogroup(everyone.groupBy("lang", "table"))
    values = parts.applyInArrow(compare, "lang string, source string, item string, value long")
    return values.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """lang, source, part, item, value and rank: which sources and terms set a source apart.

    Terms count that occur in at least least_docs documents of their language. With p and q for a term's
    share in two places, the difference is (p - q)^2 / q, rounded down. part `pair`: every other source of
    the language, and the difference summed over all terms. part `term`: the `top` terms that the source
    uses more than its language does. Ranks go by value, then by item. A language with one source and
    no terms gives no rows; repeated rows count as often as they occur."""
    spark = docs.sparkSession
    folder = scratch_location(spark, "divergence")
    term_counts(docs).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")

    spread = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("n_docs").alias("n_docs"))
    kept = counts.drop("n_docs").join(spread.where(F.col("n_docs") >= least_docs).drop("n_docs"), ["lang", "term"])
    kept.write.parquet(f"{folder}/kept")
    kept = spark.read.parquet(f"{folder}/kept")

    langs = kept.groupBy("lang").agg(F.count_distinct("term").alias("n_terms"), F.sum("n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    everyone = counts.where("term is null").select("lang", "source")
    sizes = everyone.groupBy("lang").agg(F.count("*").alias("n_sources"))
    sources = everyone.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").join(sizes, "lang").na.fill(0)
    sources = sources.withColumn("absent", F.when(F.col("n_terms") > 0, _share(F.lit(0), F.greatest(F.col("total") + F.col("n_terms"), F.lit(1)))).otherwise(1))
    sources.write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources")

    shares = kept.join(sources, ["lang", "source"]).withColumns({
        "p": _share("n", F.col("total") + F.col("n_terms")),
        "q": _share("lang_n", F.col("lang_total") + F.col("n_terms")),
    })
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), _difference(F.col("p"), F.col("q")).alias("value"))
    terms = terms.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top)
    pairs = _between_sources(shares, sources).withColumn("rank", F.row_number().over(by_value))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(*columns).unionByName(terms.withColumn("part", F.lit("term")).select(*columns))
