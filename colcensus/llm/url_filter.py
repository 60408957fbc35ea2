"""URL filtering with host and path allow/block rules, indexed in a memory-mapped sorted array of digests.

Spark hashes and sorts the rules into files of bounded size. Executors memory-map those files, so
even millions of rules need no heap memory and no shuffle of the URLs. Rule sets too large to store
on every executor are joined to the URLs instead, producing the same verdicts.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    left,
    lit,
    pmod,
    regexp_extract,
    struct,
    translate,
    xxhash64,
)

from colcensus.functions import named
from colcensus.llm.arrays import dictionary_encode, concat_ranges, to_numpy
from colcensus.llm.shipping import MappedFile, serialize_batch
from colcensus.llm.tables import (
    map_groups,
    checkpoint_to_folder,
    clean_text_column,
    with_computed_columns,
)
from colcensus.operators.frames import lookup_join

ALLOW, BLOCK = "allow", "block"

# Status codes for index keys. When rules conflict, the highest code takes precedence.
_ABSENT, _HOST_HAS_RULES, _ALLOWED, _BLOCKED = range(4)
# Must match the seed of Spark's xxhash64.
_SEED = 42
# Bytes per entry for the digest, code and key offset.
_ENTRY_BYTES = 13
_RULES_PER_FILE = 250_000
_MAX_INDEX_BYTES = 4 << 30


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII letters."""
    return _lower_ascii(regexp_extract(url, "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


class _ValidatedRules(NamedTuple):
    """Normalized, validated rules with summary statistics computed in a single pass."""

    rows: DataFrame
    total: int
    index_bytes: int
    path_lengths: tuple[int, ...]
    most_labels: int

    @classmethod
    def of(cls, rules: DataFrame) -> _ValidatedRules:
        rules = rules.select(
            _lower_ascii(clean_text_column("host")).alias("host"),
            clean_text_column("path").alias("path"),
            "verdict",
        )
        rules = rules.where("host != ''")
        is_valid = f"verdict IN ('{ALLOW}', '{BLOCK}') AND left(path, 1) IN ('', '/') AND host NOT LIKE '%/%'"
        total, index_bytes, invalid_count, path_lengths, max_labels = rules.selectExpr(
            "count(*)",
            f"nvl(sum(2 * ({_ENTRY_BYTES} + octet_length(host)) + octet_length(path)), 0)",
            f"count_if(({is_valid}) IS NOT TRUE)",
            "sort_array(collect_set(length(path)))",
            "nvl(max(size(split(host, '[.]'))), 0)",
        ).first()
        if invalid_count:
            raise ValueError(
                f"{invalid_count} rules lack a plain host, a path that starts with / or a known verdict"
            )
        return cls(rules, total, index_bytes, tuple(path_lengths), max_labels)


@dataclass(frozen=True)
class RuleIndex:
    """A digest index of rule keys (host plus path, or host alone), hash-partitioned into files."""

    files: Mapping[int, MappedFile]
    file_count: int
    path_lengths: tuple[int, ...]
    most_labels: int

    @classmethod
    def build(
        cls,
        rules: DataFrame,
        rules_per_file: int = _RULES_PER_FILE,
        max_bytes: int = _MAX_INDEX_BYTES,
    ) -> RuleIndex:
        """Build an index from rules with ``host``, ``path`` and ``verdict`` columns.

        A null or empty path matches every path. Rules without a host are ignored, and block overrides
        allow for the same host and path. An unknown verdict, or a path that does not start with ``/``,
        raises ``ValueError``. Every executor stores the index on disk, so its size is estimated first
        and ``ValueError`` is also raised if it could exceed ``max_bytes``. Use :func:`apply_rules` for
        rule sets of any size.
        """
        validated = _ValidatedRules.of(rules)
        if validated.index_bytes > max_bytes:
            raise ValueError(
                f"the index could take {validated.index_bytes} bytes on each executor, but max_bytes is {max_bytes}"
            )
        return cls._of_checked(validated, rules_per_file)

    @classmethod
    def _of_checked(cls, rules: _ValidatedRules, rules_per_file: int) -> RuleIndex:
        spark = rules.rows.sparkSession
        file_count = rules.total // rules_per_file + 1
        code_expr = f"if(verdict = '{BLOCK}', {_BLOCKED}Y, {_ALLOWED}Y)"
        entries_df = (
            rules.rows.selectExpr(
                f"stack(2, host || path, {code_expr}, host, {_HOST_HAS_RULES}Y) AS (key, code)"
            )
            .groupBy("key")
            .agg(F.max("code").alias("code"))
            .withColumn("digest", xxhash64("key"))
            .withColumn("file", pmod("digest", lit(file_count)))
        )
        serialized_df = map_groups(
            entries_df,
            ["file"],
            _serialize_sorted_entries,
            "file long, image binary",
            file_count,
        )
        files = {
            row.file: MappedFile.publish(spark, row.image)
            for row in serialized_df.toLocalIterator()
        }
        return cls(files, file_count, rules.path_lengths, rules.most_labels)

    def longest_rules(
        self, hosts: pa.Array, paths: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each URL's longest matching rule (or None) and whether that rule blocks it."""
        rules = np.full(len(hosts), None, object)
        best_lengths = np.zeros(len(hosts), np.int64)
        blocked = np.zeros(len(hosts), bool)
        for num_dots in range(self.most_labels):
            domains = pc.struct_field(
                pc.extract_regex(
                    hosts, rf"(?P<domain>[^.]*(?:\.[^.]*){{{num_dots}}})$"
                ),
                0,
            )
            candidates = np.flatnonzero(self._codes(domains.fill_null("")))
            domains = domains.take(candidates)
            candidate_paths = paths.take(candidates)
            max_path_length = pc.max(pc.utf8_length(candidate_paths)).as_py() or 0
            for length in (
                length for length in self.path_lengths if length <= max_path_length
            ):
                prefixes = pc.utf8_slice_codeunits(candidate_paths, 0, length)
                keys = pc.binary_join_element_wise(
                    domains, prefixes, pa.scalar("", domains.type)
                )
                codes = self._codes(keys)
                key_lengths = to_numpy(pc.utf8_length(keys))
                is_better_match = (codes >= _ALLOWED) & (
                    key_lengths >= best_lengths[candidates]
                )
                url_indices = candidates[is_better_match]
                rules[url_indices] = to_numpy(keys.filter(is_better_match))
                best_lengths[url_indices], blocked[url_indices] = (
                    key_lengths[is_better_match],
                    codes[is_better_match] == _BLOCKED,
                )
        return rules, blocked

    def _codes(self, keys: pa.Array) -> np.ndarray:
        distinct_keys, inverse_indices = dictionary_encode(keys)
        encoded_keys = distinct_keys.cast(pa.large_binary()).to_pylist()
        digests = np.array(
            [xxhash.xxh64_intdigest(key, _SEED) for key in encoded_keys], np.uint64
        ).view(np.int64)
        codes = np.full(len(distinct_keys), _ABSENT, np.int8)
        file_ids = digests % self.file_count
        for file_id in self.files.keys() & set(file_ids.tolist()):
            key_indices = np.flatnonzero(file_ids == file_id)
            codes[key_indices] = probe(
                self.files[file_id].open(),
                digests[key_indices],
                distinct_keys.take(key_indices),
            )
        return codes[inverse_indices]


def probe(entries: pa.RecordBatch, digests: np.ndarray, keys: pa.Array) -> np.ndarray:
    """Look up each key's ``code`` in entries sorted by ``digest``, returning 0 for missing keys.

    The full key is compared with every entry that shares its digest, so collisions cannot cause false matches.
    """
    entry_digests = to_numpy(entries["digest"])
    starts = np.searchsorted(entry_digests, digests, side="left")
    counts = np.searchsorted(entry_digests, digests, side="right") - starts
    key_indices = np.repeat(np.arange(len(digests)), counts)
    entry_indices = concat_ranges(starts, counts)
    is_match = to_numpy(
        pc.equal(keys.take(key_indices), entries["key"].take(entry_indices))
    )
    codes = np.full(len(digests), _ABSENT, np.int8)
    codes[key_indices[is_match]] = to_numpy(entries["code"])[entry_indices[is_match]]
    return codes


def classify_urls(
    df: DataFrame, index: RuleIndex, *, url_col: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add or replace the ``host``, ``path``, ``rule`` and ``verdict`` columns.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest
    rule wins, with ties broken by the longer host. If no rule matches, ``rule`` is null and the verdict
    is ``default``. A URL that is null or lacks ``://`` has an empty host and path and matches no rule.
    URL length is not limited. All rows are preserved, including duplicates, and empty input produces
    empty output.
    """
    _validate_default_verdict(default)

    def classify_batch(paths: pa.Array, hosts: pa.Array) -> tuple:
        rules, blocked = index.longest_rules(hosts, paths)
        return rules, np.where(
            np.equal(rules, None), default, np.where(blocked, BLOCK, ALLOW)
        )

    return with_computed_columns(
        _split(df, url_col),
        [col("path"), col("host")],
        "rule string, verdict string",
        classify_batch,
    )


def apply_rules(
    df: DataFrame,
    rules: DataFrame,
    *,
    url_col: str = "url",
    default: str = ALLOW,
    max_bytes: int = _MAX_INDEX_BYTES,
) -> DataFrame:
    """Classify URLs like :func:`classify_urls`, using a rule table of any size (see :meth:`RuleIndex.build`).

    If the estimated index size is within ``max_bytes``, every executor memory-maps the index. Otherwise
    the rules are applied with skew-tolerant joins, which spread a hot host or path across many tasks.
    """
    _validate_default_verdict(default)
    validated = _ValidatedRules.of(rules)
    if validated.index_bytes <= max_bytes:
        return classify_urls(
            df,
            RuleIndex._of_checked(validated, _RULES_PER_FILE),
            url_col=url_col,
            default=default,
        )

    # Characters beyond the longest rule path cannot affect a match, so classify each host and prefix only once.
    path_prefix = left("path", lit(max(validated.path_lengths))).alias("start")
    urls_df = (
        _split(df, url_col)
        .drop("rule", "verdict")
        .select(struct("*").alias("row"), "host", path_prefix)
    )
    matches_df = checkpoint_to_folder(
        _join_longest_match(
            checkpoint_to_folder(urls_df.select("host", "start").distinct()), validated
        )
    )
    return lookup_join(urls_df, matches_df, ["host", "start"]).selectExpr(
        "row.*", "rule", f"nvl(verdict, '{default}') AS verdict"
    )


def _join_longest_match(prefixes_df: DataFrame, rules: _ValidatedRules) -> DataFrame:
    """Return the longest ``rule`` and its ``verdict`` for each matched ``host`` and path prefix (``start``)."""
    verdict_agg = named(
        verdict=f"if(bool_or(verdict = '{BLOCK}'), '{BLOCK}', '{ALLOW}')"
    )
    verdicts_df = checkpoint_to_folder(
        rules.rows.groupBy(col("host").alias("domain"), "path").agg(*verdict_agg)
    )
    lengths_df = checkpoint_to_folder(
        verdicts_df.groupBy("domain").agg(*named(lengths="collect_set(length(path))"))
    )

    domains_expr = f"transform(sequence(1, {rules.most_labels}), labels -> substring_index(host, '.', -labels))"
    domains_df = prefixes_df.selectExpr(
        "host", "start", f"explode(array_distinct({domains_expr})) AS domain"
    )
    candidates_df = lookup_join(domains_df, lengths_df, ["domain"], "inner")
    paths_expr = "transform(filter(lengths, size -> size <= length(start)), size -> left(start, size))"
    keys_df = checkpoint_to_folder(
        candidates_df.selectExpr(
            "host", "start", "domain", f"explode({paths_expr}) AS path"
        )
    )
    matches_df = lookup_join(
        keys_df, verdicts_df, ["domain", "path"], "inner"
    ).withColumn("rule", concat("domain", "path"))
    longest_match = named(
        winner="max_by(struct(rule, verdict), struct(length(rule), length(domain)))"
    )
    return (
        matches_df.groupBy("host", "start")
        .agg(*longest_match)
        .select("host", "start", "winner.*")
    )


def _split(df: DataFrame, url_col: str) -> DataFrame:
    url = clean_text_column(url_col)
    return df.withColumns({"host": url_host(url), "path": url_path(url)})


def _validate_default_verdict(default: str) -> None:
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW} or {BLOCK}")


def _serialize_sorted_entries(entries: pa.Table) -> tuple:
    (batch,) = (
        entries.select(["digest", "key", "code"])
        .sort_by("digest")
        .combine_chunks()
        .to_batches()
    )
    return entries["file"][:1], [serialize_batch(batch)]


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
