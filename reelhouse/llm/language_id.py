"""Language identification by fusing what a record says and where it comes from.

The evidence is combined with Bayes' rule:

- the text, by a naive Bayes model of letter trigrams, fitted on a bounded
  sample of the labelled documents of each language;
- the language that the page's markup declares, and the one that its address
  names (a path part or the end of the host name). How far each can be believed
  is counted over all records: how often a declared language goes with which text;
- the host: what other records of the host are written in, smoothed by its
  domain, which is smoothed by all records. These counts are grouped sums, so a
  host with a third of all rows is summed before it is shuffled.

Defined results: evidence that is missing (null, empty or unknown) leaves the
others to decide; a record without letters has the language ``und`` and is not
accepted; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import row_key, slices, stored

GRAMS = 1 << 16
LETTER = r"[A-Za-z\x{C0}-\x{10FFFF}]"
TEMPER = 0.2  # neighbouring trigrams share letters, so they count for less than independent ones


def trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all letter trigrams (a word's borders count as spaces), and how many each text has."""
    joined = "  ".join(["", *(t or "" for t in texts), ""]).lower()
    chars = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    letter = (chars >= 0xC0) | ((chars >= 97) & (chars <= 122))
    c = np.where(letter, chars, np.uint32(32)).astype(np.uint32)
    gram = (c[:-2] * np.uint32(0x9E3779B1) + c[1:-1] * np.uint32(0x85EBCA77) + c[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(16)
    here = letter[1:-1]
    ends = np.cumsum([len((t or "").lower()) + 2 for t in texts])  # where the border after each text begins
    total = np.concatenate([[0], np.cumsum(here)])
    return gram[here], np.diff(np.concatenate([[0], total[np.minimum(ends - 1, len(here))]]))


@dataclass
class TextModel:
    languages: list[str]
    weights: np.ndarray  # log probability of a bucket, by language

    def scores(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Log likelihood of every text in each language, and its number of letters."""
        grams, counts = trigrams(texts)
        some = np.flatnonzero(counts)
        out = np.zeros((len(texts), len(self.languages)))
        if len(some):
            starts = np.cumsum(counts)[some] - counts[some]
            for k in range(len(self.languages)):
                out[some, k] = np.add.reduceat(self.weights[k][grams], starts, dtype=np.float64)
        return out, counts


def fit_text_model(labelled: DataFrame, sample_rows: int = 5000) -> TextModel:
    """Fit on about ``sample_rows`` rows of (doc_id, text, lang) for each language, or all it has, drawn by a hash of the row."""
    labelled = labelled.where("lang IS NOT NULL").where(F.col("text").rlike(LETTER)).select("doc_id", "text", "lang")
    shares = labelled.groupBy("lang").agg((F.lit(float(sample_rows)) / F.count("*")).alias("share"))
    drawn = F.pmod(row_key("doc_id", "text"), F.lit(1 << 40)) < F.col("share") * float(1 << 40)
    sample = labelled.join(F.broadcast(shares), "lang").where(drawn).select("doc_id", "text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text", 2_000_000):
            langs, texts = np.array(b.column("lang").to_pylist()), b.column("text").to_pylist()
            for lang in np.unique(langs):
                n = np.bincount(trigrams([texts[i] for i in np.flatnonzero(langs == lang)])[0], minlength=GRAMS)
                some = np.flatnonzero(n)
                arrays = [pa.array([str(lang)] * len(some)), pa.array(some), pa.array(n[some])]
                yield pa.RecordBatch.from_arrays(arrays, ["lang", "gram", "n"])

    rows = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = rows.toArrow()  # GRAMS rows a language at most
    languages = sorted(set(table["lang"].to_pylist()))
    weights = np.full((len(languages), GRAMS), 0.5)
    number = np.array([languages.index(x) for x in table["lang"].to_pylist()], np.int64)
    weights[number, table["gram"].to_numpy()] += table["n"].to_numpy()
    return TextModel(languages, np.log(weights / weights.sum(axis=1, keepdims=True)).astype(np.float32) if languages else weights)


def document_records(documents: DataFrame) -> DataFrame:
    """Records of documents: the source stands for the host; there is no markup or address."""
    none = F.lit(None).cast("string")
    return documents.select(
        F.col("doc_id").cast("long"), F.lit(None).cast("long").alias("page_id"), F.col("source").alias("host"), F.lit("documents").alias("domain"), none.alias("declared"), none.alias("address"), "text"
    )


def page_records(pages: DataFrame) -> DataFrame:
    """Records of web pages: host, declared language and the language in the address are read from url and html."""
    host = F.lower(F.regexp_extract("url", r"^\w+://([^/?#:]+)", 1))
    path = F.lower(F.regexp_extract("url", r"^\w+://[^/?#]+/([a-zA-Z]{2})(?:[-/?#]|$)", 1))
    visible = F.regexp_replace("html", r"(?is)<(script|style|title)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&\w+;", " ")
    return pages.select(
        F.lit(None).cast("long").alias("doc_id"),
        F.col("page_id").cast("long"),
        host.alias("host"),
        F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"),
        F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]{2})", 1)).alias("declared"),
        F.when(path != "", path).otherwise(F.regexp_extract(host, r"\.([a-z]{2})$", 1)).alias("address"),
        visible.alias("text"),
    )


def _log_shares(weights: list[Column]) -> Column:
    total = sum(weights[1:], weights[0])
    return F.array(*[F.log(w / total) for w in weights])


def identify(records: DataFrame, model: TextModel, smoothing: float = 20.0, least: float = 0.5) -> DataFrame:
    """The language of every record (see ``document_records`` and ``page_records``).

    Returns doc_id, page_id, language, confidence, and accepted: whether there
    are letters and one language has at least the probability ``least``.
    """
    names = model.languages
    schema = "doc_id long, page_id long, host string, domain string, declared string, address string, letters long, said array<double>"

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text", 2_000_000):
            scores, letters = model.scores(b.column("text").to_pylist())
            scores = TEMPER * (scores - scores.max(axis=1, initial=-np.inf, keepdims=True)) if names else scores
            said = pa.FixedSizeListArray.from_arrays(pa.array(scores.ravel()), len(names)).cast(pa.list_(pa.float64())) if names else pa.array([[]] * b.num_rows, pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*[b.column(i) for i in range(6)], pa.array(letters), said], [*b.schema.names[:6], "letters", "said"])

    known = F.array(*map(F.lit, names)).cast("array<string>")
    heard = {c: F.when(F.array_contains(known, F.col(c)), F.col(c)).otherwise("") for c in ("declared", "address")}
    rows = stored(records.mapInArrow(each, schema).withColumns({**heard, "host": F.coalesce("host", F.lit("")), "domain": F.coalesce("domain", F.lit(""))}), "languages")
    if not names:
        return rows.select("doc_id", "page_id", F.lit("und").alias("language"), F.lit(0.0).alias("confidence"), F.lit(False).alias("accepted"))
    # what the text alone says, as shares that sum to one; texts without letters say nothing
    power = [F.exp(F.col("said")[k]) for k in range(len(names))]
    shares = {f"p{k}": F.when(F.col("letters") > 0, power[k] / sum(power[1:], power[0])).otherwise(0.0) for k in range(len(names))}
    rows = rows.withColumns(shares)

    def sums(prefix: str, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.sum(p).alias(f"{prefix}{k}") for k, p in enumerate(shares)])

    everywhere, count = sums("a").withColumn("n", F.lit(0)).first(), range(len(names))
    overall = [((everywhere[k] or 0) + 1) for k in count]
    overall = [x / sum(overall) for x in overall]
    priors = sums("h", "domain", "host").join(sums("d", "domain"), "domain")
    rows = rows.join(priors, ["domain", "host"])
    # each record's own share is taken out of the counts, so that it does not vouch for itself
    domain = [F.col(f"d{k}") - F.col(f"p{k}") + smoothing * overall[k] for k in count]
    in_domain = sum(domain[1:], domain[0])
    host = [F.greatest(F.col(f"h{k}") - F.col(f"p{k}"), F.lit(0.0)) + smoothing * F.greatest(domain[k] / in_domain, F.lit(1e-6)) for k in count]
    evidence = [F.col("said"), _log_shares(host)]
    for column in heard:  # P(declared | language) from a table of languages by languages
        table = {r[column]: [r[f"e{k}"] for k in count] for r in sums("e", column).collect()}
        seen = [sum(v[k] for v in table.values()) + len(names) + 1 for k in count]
        chances = F.lit(None).cast("array<double>")
        for name, v in table.items():
            if name:  # nothing declared tells nothing
                chances = F.when(F.col(column) == name, F.array(*[F.lit(float(np.log((v[k] + 1) / seen[k]))) for k in count])).otherwise(chances)
        evidence.append(F.coalesce(chances, F.array(*[F.lit(0.0)] * len(names))))
    total = F.array(*[sum((e[k] for e in evidence[1:]), evidence[0][k]) for k in count])
    rows = rows.select("doc_id", "page_id", "letters", total.alias("total"))
    best = F.array_max("total")
    confidence = 1 / F.aggregate("total", F.lit(0.0), lambda s, x: s + F.exp(x - best))
    some = F.col("letters") > 0
    return rows.select(
        "doc_id",
        "page_id",
        F.when(some, F.element_at(known, F.array_position("total", best).cast("int"))).otherwise("und").alias("language"),
        F.when(some, confidence).otherwise(0.0).alias("confidence"),
        (some & (confidence >= least)).alias("accepted"),
    )


def keep_identified(documents: DataFrame, sample_rows: int = 5000) -> DataFrame:
    """``documents`` less those whose language cannot be told; all columns pass through, rows are not changed."""
    # documents have no page_id, so it can carry the text's hash, which tells rows with a repeated id apart
    records = document_records(documents).withColumn("page_id", F.xxhash64("text"))
    found = identify(records, fit_text_model(documents, sample_rows)).where("NOT accepted")
    gone = stored(found.select(F.col("doc_id").alias("__id"), F.col("page_id").alias("__text")).distinct(), "unidentified")
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__text"))
    return documents.join(gone, same, "left_anti")
