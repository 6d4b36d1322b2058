"""URL rules kept as a sorted array of 64-bit digests that tasks memory-map.

Every rule is a host and the begin of a path. A url is probed with the digests of
all its host suffixes and path prefixes by binary search; the stored rule text
then confirms each find, so two texts with one digest can't be confused.
"""

from __future__ import annotations

import re
import string

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.side_table import matches, side_table, write_sorted

# The seed that Spark's own xxhash64 function uses.
_SEED = 42
_PARTS = re.compile(r"([^/?#]*)([^?#]*)").match
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path; both empty for null and where ``://`` is missing."""
    at = url.find("://") if url else -1
    if at < 0:
        return "", ""
    host, path = _PARTS(url[at + 3:]).groups()
    return host.translate(_LOWER), path


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", id_column: str = "page_id",
               url_column: str = "url") -> DataFrame:
    """Returns ``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` has ``rule`` (host, then the begin of a path, such as
    ``example.org/en/``) and ``verdict``. A rule fits its host and all
    subdomains; of several the longest wins, then the longer host. A url that
    no rule lists gets a null rule and the verdict ``otherwise``. Of rules that
    repeat with different verdicts the alphabetically last counts; null rules are ignored.
    """
    listed = (rules.where("rule is not null").groupBy("rule").agg(F.max("verdict").alias("verdict"))
              .select(F.xxhash64("rule").alias("digest"), "rule", "verdict"))
    files = tuple(write_sorted(listed, "digest", "url-rules"))
    cut = F.locate("/", "rule")
    sizes = listed.agg(F.collect_set(F.when(cut > 0, F.length("rule") - cut + 1).otherwise(0)).alias("paths"),
                       F.max(F.when(cut > 0, cut - 1).otherwise(F.length("rule"))).alias("host")).first()
    path_sizes, longest_host = sorted(sizes.paths), sizes.host or 0

    def judge(batches):
        for batch in batches:
            found = [split_url(url) for url in batch.column(1).to_pylist()]
            owners, texts = [], []
            for row, (host, path) in enumerate(found):
                if not host:
                    continue
                at = 0
                while True:
                    if len(host) - at <= longest_host:
                        for size in path_sizes:
                            if size <= len(path):
                                owners.append(row)
                                texts.append(host[at:] + path[:size])
                    at = host.find(".", at) + 1
                    if not at:
                        break
            table = side_table(files)
            digests = np.array([xxhash.xxh64_intdigest(text.encode(), _SEED) for text in texts], np.uint64).view(np.int64)
            best: list[tuple] = [(0, 0, None, otherwise)] * len(found)
            for probe, place in zip(*(side.tolist() for side in matches(table.column("digest"), digests))) if len(table) else ():
                rule = table.table.column("rule")[place].as_py()
                if rule == texts[probe]:
                    host_size = (rule + "/").index("/")
                    best[owners[probe]] = max(best[owners[probe]], (len(rule), host_size, rule, table.table.column("verdict")[place].as_py()),
                                              key=lambda option: option[:2])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([host for host, _ in found], pa.string()), pa.array([path for _, path in found], pa.string()),
                pa.array([option[2] for option in best], pa.string()), pa.array([option[3] for option in best], pa.string()),
            ], ["page_id", "host", "path", "rule", "verdict"])

    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"))
    return rows.mapInArrow(judge, f"page_id {rows.schema['id'].dataType.simpleString()}, host string, path string, rule string, verdict string")
