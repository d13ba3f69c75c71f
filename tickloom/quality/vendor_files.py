"""Vendor file quality checks: reject quarantine, load audits and duplicate file detection."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tickloom.functions.columns import named
from tickloom.operators.lookup import LookupTable, join_in_blocks
from tickloom.operators.ordered import in_order
from tickloom.operators.validation import Whitelist
from tickloom.sources.layers import TICK_COLUMNS
from tickloom.sources.scratch import materialize
from tickloom.sources.table import Layout, Table
from tickloom.sources.vendor_files import parse_valid_lines, validate_lines

log = logging.getLogger(__name__)

LINE_QUARANTINE = Layout("file_name string, line_no bigint, line string, reason string")
LOAD_AUDIT = Layout(
    "file_name string, line_count bigint, headers bigint, accepted bigint, unparsed bigint, "
    "invalid bigint, first_time timestamp, last_time timestamp, reject_rate double"
)

# Fields never contain commas, so distinct ticks always produce distinct hash inputs.
_TICK_DIGEST = f"unhex(sha2(concat_ws(',', unix_micros(timestamp), {', '.join(TICK_COLUMNS[1:])}), 256))"


def quarantine_rejects(
    lines: DataFrame, quarantine: Table, whitelist: Whitelist
) -> DataFrame:
    """Quarantine each rejected line with the first rule it failed, and log counts by reason.

    Returns the appended rows.
    """
    rejects = (
        validate_lines(lines, whitelist)
        .filter("verdict NOT IN ('header', 'accepted')")
        .selectExpr("file_name", "line_no", "line", "verdict AS reason")
    )
    quarantined = quarantine.append(rejects).rows()
    log.info("rejected lines by reason: %s", count_rejects(quarantined))
    return quarantined


def count_rejects(rejects: DataFrame) -> dict[str, int]:
    """Count quarantined rows by `reason`."""
    return dict(sorted(rejects.groupBy("reason").count().collect()))


def audit_load(lines: DataFrame, audit_table: Table, whitelist: Whitelist) -> DataFrame:
    """Append one audit row per file with line counts by outcome, and return the appended rows."""
    unparsed_verdicts = "'too_few_fields', 'bad_number'"
    accepted_time = "IF(verdict = 'accepted', timestamp, NULL)"
    counts = (
        validate_lines(lines, whitelist)
        .groupBy("file_name")
        .agg(
            *named(
                line_count="count(*)",
                headers="count_if(verdict = 'header')",
                accepted="count_if(verdict = 'accepted')",
                unparsed=f"count_if(verdict IN ({unparsed_verdicts}))",
                invalid=f"count_if(verdict NOT IN ('header', 'accepted', {unparsed_verdicts}))",
                first_time=f"min({accepted_time})",
                last_time=f"max({accepted_time})",
            )
        )
        .selectExpr(
            "*", "try_divide(unparsed + invalid, line_count - headers) AS reject_rate"
        )
    )
    return audit_table.append(counts).rows()


def find_resent_files(lines: DataFrame, whitelist: Whitelist) -> DataFrame:
    """Find file pairs that share at least half of the smaller file's distinct accepted ticks.

    A naive self-join would blow up on ticks that appear in many files. Instead, identical files
    are deduplicated to one canonical file and candidate pairs are found by prefix filtering. Only
    matching pairs are expanded back to all of their copies.
    """
    ticks = parse_valid_lines(lines, whitelist).selectExpr(
        "file_name", f"{_TICK_DIGEST} AS tick"
    )
    postings = materialize(ticks.distinct())
    files = materialize(_find_canonical_files(postings))
    canonical_files = files.filter("file_name = original").selectExpr(
        "file_name", "ticks"
    )
    overlaps = _find_overlapping_files(
        LookupTable(canonical_files, ["file_name"]).join(postings)
    ).union(canonical_files.selectExpr("file_name", "file_name", "ticks"))

    def select_copies(side: str) -> DataFrame:
        return files.selectExpr(
            f"original AS {side}", f"struct(file_name, ticks) AS {side}_copy"
        )

    return (
        overlaps.join(select_copies("smaller"), "smaller")
        .join(select_copies("larger"), "larger")
        .filter("smaller != larger OR smaller_copy < larger_copy")
        .selectExpr(
            "least(smaller_copy, larger_copy).file_name AS first_file",
            "greatest(smaller_copy, larger_copy).file_name AS second_file",
            "least(smaller_copy, larger_copy).ticks AS first_ticks",
            "greatest(smaller_copy, larger_copy).ticks AS second_ticks",
            "shared_ticks",
            "smaller = larger AS identical",
        )
    )


def _find_canonical_files(postings: DataFrame) -> DataFrame:
    """Return each file's `ticks` count and `original`, the lowest file name with equal content."""
    checksum_exprs = {
        f"sum_{offset}": f"sum(cast(conv(hex(substr(tick, {offset}, 8)), 16, 10) AS decimal(28)))"
        for offset in (1, 9)
    }
    content_key = ["ticks", *checksum_exprs]
    files = postings.groupBy("file_name").agg(
        *named(ticks="count(*)", **checksum_exprs)
    )
    canonical_files = files.groupBy(*content_key).agg(*named(original="min(file_name)"))
    return files.join(canonical_files, content_key).selectExpr(
        "file_name", "ticks", "original"
    )


def _collapse_shared_ticks(postings: DataFrame) -> DataFrame:
    """Collapse ticks that appear in exactly the same files into one `tick` with a `weight`.

    Near-duplicate files then join once per tick group rather than once per shared tick.
    """
    file_set_checksums = {
        f"sum_{seed}": f"sum(cast(xxhash64({seed}, file_name) AS decimal(28)))"
        for seed in (1, 2)
    }
    tick_groups = (
        postings.groupBy("tick")
        .agg(*named(holders="count(*)", **file_set_checksums))
        .filter("holders > 1")
        .groupBy("holders", *file_set_checksums)
        .agg(*named(tick="min(tick)", weight="count(*)"))
        .drop(*file_set_checksums)
    )
    return materialize(LookupTable(materialize(tick_groups), ["tick"]).join(postings))


def _find_overlapping_files(postings: DataFrame) -> DataFrame:
    """Return `smaller`, `larger` and `shared_ticks` for pairs with `shared_ticks >= ticks / 2`.

    Uses prefix filtering: any subset with more than half of the smaller file's `ticks` must
    include a shared tick. The tick groups with the lowest ratio of file count to weight generate
    candidate pairs, and the remaining groups are checked only against those candidates.
    """
    shared_postings = _collapse_shared_ticks(postings)
    costs = shared_postings.selectExpr("*", "holders / weight AS cost")
    by_cost = in_order(costs, ["file_name"], ["cost", "tick"])
    probes = materialize(
        by_cost.with_totals(from_here={"rest": ("sum", "weight")}).selectExpr(
            *("tick", "file_name AS smaller", "ticks", "weight", "holders"),
            "2 * rest >= ticks AS is_rare",
        )
    )
    tick_index = shared_postings.selectExpr(
        "tick", "holders", "file_name AS larger", "ticks AS larger_ticks"
    )
    pair_key = ["smaller", "larger", "ticks"]

    rare_matches = materialize(
        join_in_blocks(
            probes.filter("is_rare"),
            tick_index,
            ["tick", "holders"],
            "larger",
            "holders",
        )
        .filter("ticks < larger_ticks OR ticks = larger_ticks AND smaller < larger")
        .groupBy(*pair_key)
        .agg(*named(weight="sum(weight)"))
    )
    candidate_counts = LookupTable(rare_matches.groupBy("smaller").count(), ["smaller"])
    common_probes, candidates = map(
        candidate_counts.join,
        (probes.filter("NOT is_rare"), rare_matches.drop("weight")),
    )
    common_matches = (
        join_in_blocks(
            common_probes, candidates, ["smaller", "ticks", "count"], "larger", "count"
        )
        .join(tick_index, ["tick", "larger"], "semi")
        .select(*pair_key, "weight")
    )
    return (
        rare_matches.union(common_matches)
        .groupBy(*pair_key)
        .agg(*named(shared_ticks="sum(weight)"))
        .filter("2 * shared_ticks >= ticks")
        .drop("ticks")
    )
