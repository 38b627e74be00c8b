"""URL allowlist and blocklist filtering using sort-merge range joins.

Reversing the domain labels turns ``blog.example.net`` into ``net.example.blog.``, so all hosts matched by a rule for
``example.net`` form one contiguous key range, as do all paths that start with a rule's path. These ranges are either
nested or disjoint, so a sweep over rules and URLs in key order can track the active rules on a stack. The first sweep
finds the rule hosts that cover each host, and the second finds the longest matching path prefix for each of those.

Sweeps run on equally sized range partitions, with each rule replicated to the partitions it overlaps. A hot host with
a third of all pages is therefore spread over a third of the tasks. Rules are never collected to the driver, so there
can be as many rules as pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakebook.llm.corpus import unique_column_name, with_struct_fields
from stakebook.llm.expressions import ascii_lower
from stakebook.llm.slices import RangePartitioner
from stakebook.operators.joins import skew_join
from stakebook.session import scratch_table

ALLOW = "allow"
BLOCK = "block"
RULE_SCHEMA = "host string, path string, action string"

# Sweep event types, in processing order for equal keys.
_PUSH, _PROBE, _POP = range(3)

# This byte never occurs in UTF-8, so appending it to a prefix gives an upper bound for all keys with that prefix.
_MAX_KEY_SUFFIX = b"\xff"

# Range partitioning uses this many leading key bytes plus a hash salt, which keeps the partition bounds small.
_BOUND_BYTES = 512
_LONG_RANGE = (-(1 << 63), (1 << 63) - 1)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def _parse_url_columns(bare_hosts: bool) -> dict[str, Column]:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    if bare_hosts:
        host = F.regexp_replace(
            F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", ""
        )
    return {"host": ascii_lower(host), "path": path}


def _reversed_host() -> Column:
    return F.concat_ws(".", F.reverse(F.split("host", r"\.")), F.lit(""))


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    action = F.col("action")
    unknown_action_error = F.raise_error(F.concat(F.lit("unknown action "), action))
    validated_action = F.when(action.isin(ALLOW, BLOCK), action).otherwise(
        unknown_action_error
    )
    return (
        rules.where((F.col("host") != "") & action.isNotNull())
        .groupBy(
            ascii_lower("host").alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
        .agg(
            F.when(F.bool_or(validated_action == BLOCK), BLOCK)
            .otherwise(ALLOW)
            .alias("action")
        )
    )


def _build_sweep_events(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Union both inputs as ``event`` rows, with one partition per ``slice``. Both need a string ``key`` column.

    Each prefix emits a push event at its key and a pop event after the last key with that prefix. Both events are
    replicated to every partition that the range overlaps.
    """

    def make_partition_key(key: Column, salt: Column) -> Column:
        return F.struct(
            F.substring(key, 1, _BOUND_BYTES).alias("key"), salt.alias("salt")
        )

    key = F.col("key").cast("binary")
    end_key = F.concat(key, F.lit(_MAX_KEY_SUFFIX))
    probe_partition_key = make_partition_key(key, F.xxhash64(*probes.columns))
    partitioner = RangePartitioner.of(probes, probe_partition_key)
    first_partition, last_partition = (
        partitioner.number_of(make_partition_key(bound, F.lit(salt)))
        for bound, salt in zip((key, end_key), _LONG_RANGE)
    )
    prefix_events = (
        prefixes.withColumn(
            "slice", F.explode(F.sequence(first_partition, last_partition))
        )
        .withColumn("event", F.explode(F.lit([_PUSH, _POP])))
        .withColumn("key", F.when(F.col("event") == _PUSH, key).otherwise(end_key))
    )
    probe_events = probes.withColumns(
        {
            "slice": partitioner.number_of(probe_partition_key),
            "event": F.lit(_PROBE),
            "key": key,
        }
    )
    return probe_events.unionByName(
        prefix_events, allowMissingColumns=True
    ).repartitionById(partitioner.count, "slice")


def _running_window(*partition_cols: str) -> Window:
    return (
        Window.partitionBy("slice", *partition_cols)
        .orderBy("key", "event")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _match_rule_hosts(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Pair each ``host`` with every reversed rule host (``site``) that equals it or is one of its parent domains.

    The sweep stack has one slot per distinct label count in the rules. A push sets the slot and a pop clears it.
    """
    rule_hosts = rules.select(
        _reversed_host().alias("key"), F.size(F.split("host", r"\.")).alias("slot")
    ).distinct()
    hosts = urls.select("host").distinct().withColumn("key", _reversed_host())
    slot_value = F.when(F.col("event") == _PUSH, F.col("key").cast("string")).otherwise(
        ""
    )
    slots = [slot for (slot,) in rule_hosts.select("slot").distinct().collect()]
    stack = F.array(
        *(
            F.last(F.when(F.col("slot") == slot, slot_value), True).over(
                _running_window()
            )
            for slot in slots
        )
    )
    return (
        _build_sweep_events(hosts, rule_hosts)
        .withColumn("stack", stack.cast("array<string>"))
        .where(F.col("event") == _PROBE)
        .select("host", F.explode("stack").alias("site"))
        .where("site != ''")
    )


def _match_longest_prefix_rules(probes: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each probe's ``host`` and ``path`` with its longest matching rule as ``fit``, dropping unmatched probes.

    The longest match is the top of the sweep stack: the rule most recently pushed at the current stack height.
    """
    rule = F.concat("host", "path").alias("rule")
    rule_match = F.struct(
        F.length(rule).alias("length"),
        F.length("host").alias("host_length"),
        rule,
        "action",
    )
    prefixes = rules.select(
        F.concat_ws("/", _reversed_host(), "path").alias("key"), rule_match.alias("fit")
    )
    keyed_probes = probes.select(
        F.concat_ws("/", "site", "path").alias("key"), "host", "path"
    )
    return (
        _build_sweep_events(scratch_table(keyed_probes), prefixes)
        .withColumn("height", F.sum(_PROBE - F.col("event")).over(_running_window()))
        .withColumn(
            "fit",
            F.last(F.when(F.col("event") == _PUSH, F.col("fit")), True).over(
                _running_window("height")
            ),
        )
        .where((F.col("event") == _PROBE) & (F.col("height") > 0))
        .select("host", "path", "fit")
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, bare_hosts: bool = False
) -> DataFrame:
    """Parse each row's ``url`` and add ``host``, ``path``, the best matching ``rule`` and its ``verdict``.

    A rule (``host``, ``path``, ``action``) matches URLs on its host or any subdomain whose path starts with the rule's
    path. The longest rule takes precedence, then the one with the longer host, then block over allow. Unmatched rows
    get the ``default`` verdict. Rules without a host or action are ignored, and a null rule path matches every path.
    Empty input produces empty output.

    A null URL, or one without ``://``, has an empty host and path. Duplicate rows are preserved. With ``bare_hosts``,
    user info, the port and a trailing dot are stripped from the host so that they can't be used to bypass a rule.
    """
    pages = pages.withColumns(_parse_url_columns(bare_hosts))
    rules = scratch_table(_deduplicate_rules(rules))
    urls = scratch_table(pages.select("host", "path").distinct())
    matches = _match_longest_prefix_rules(
        skew_join(urls, _match_rule_hosts(urls, rules), "host"), rules
    )

    join_key = unique_column_name(pages, "address")
    match_col = unique_column_name(pages, "winner")
    best_matches = matches.groupBy("host", "path").agg(F.max("fit").alias(match_col))
    joined = pages.withColumn(join_key, F.struct("host", "path")).join(
        best_matches.select(F.struct("host", "path").alias(join_key), match_col),
        join_key,
        "left",
    )
    verdict = F.coalesce(F.col(match_col)["action"], F.lit(default)).alias("verdict")
    return with_struct_fields(
        joined, F.struct(F.col(match_col)["rule"].alias("rule"), verdict)
    ).drop(join_key, match_col)
