"""Repair conversations into an optional system turn followed by user/assistant pairs.

Turns are numbered and flagged without shuffling their full text, then split into blocks that are
aligned with the role grammar in parallel. Most conversations fit in one block. For longer ones,
each block keeps its best route between every pair of grammar states, and a tree reduction selects
among them. The repair is globally optimal even though no task aligns the whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    left,
    length,
    lit,
    posexplode,
    regexp_count,
    right,
    rtrim,
    sha2,
    size,
    sort_array,
    split,
    struct,
    try_subtract,
    unhex,
    when,
)

from tallyhouse.llm import batches
from tallyhouse.llm.turn_alignment import (
    SOUND,
    AlignmentPath,
    block_routes,
    chain_paths,
)
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.workspace import Materializer, materialize, ship_library, working_tables

TURNS_PER_BLOCK = 16
FAN_IN = 256
FAULT_TYPES = ("blank", "duplicate", "truncated")

_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
_WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
_INVALID_ROLE_PAIR_PATTERN = r"(?!su|ua|au).(?=.)"
# Ties on turn number and role are broken by a text prefix of this length, then by digest.
_TIE_BREAK_CHARS = 24
_ROUTE_SCHEMA = "audit string, cost long, entry string, exit string, target string"
_REPORTS_PER_BATCH = 4096


def _turns(conversations: DataFrame) -> DataFrame:
    """Normalize the four input columns and add a ``digest`` of conversation id, role and text."""
    turns = conversations.select(
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    conv_key = coalesce(col("conv_id").cast("string"), lit(""))
    dedup_key = concat_ws(":", conv_key, length("role"), "role", "text")
    return turns.withColumn("digest", unhex(left(sha2(dedup_key, 256), lit(32))))


def _flag_turn_faults(turns: DataFrame, store: Materializer) -> DataFrame:
    """Return each turn's 1-based ``position`` in its conversation and first matching ``fault``."""
    last_character = right(rtrim("text", lit(_WHITESPACE_CHARS)), lit(1))
    metadata = turns.select(
        "conv_id",
        "turn",
        "role",
        left("text", lit(_TIE_BREAK_CHARS)).alias("opening"),
        "digest",
        col("text").rlike(_NON_WHITESPACE_PATTERN).alias("is_filled"),
        last_character.isin(*".!?").alias("is_finished"),
    )
    sort_cols = ["turn", "role", "opening", "digest"]
    numbered = with_running_totals(
        store(metadata, "turns"), ["conv_id"], sort_cols, {"position": lit(1)}
    )
    numbered = store(numbered.drop("opening"), "numbered")
    first_occurrences = numbered.groupBy("digest").agg(
        F.min("position").alias("position")
    )
    fault = (
        when(~col("is_filled"), "blank")
        .when(col("is_original").isNull(), "duplicate")
        .when(~col("is_finished"), "truncated")
    )
    return numbered.join(
        first_occurrences.withColumn("is_original", lit(True)),
        ["digest", "position"],
        "left",
    ).withColumn("fault", fault)


def _apply_routes_udf(
    func: Callable[..., list[AlignmentPath]], *input_cols: Column | str
) -> Column:
    routes_type = pa.list_(pa.struct(batches.arrow_schema(_ROUTE_SCHEMA)))

    @arrow_udf(f"array<struct<{_ROUTE_SCHEMA}>>")
    def compute_routes(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(func, *(column.to_pylist() for column in columns)), routes_type
        )

    return compute_routes(*input_cols)


def _blocks(flagged_turns: DataFrame, block_turns: int) -> DataFrame:
    """Split conversations into blocks (``node`` of ``n_nodes``) with ``rows`` and ``routes``."""
    role_initial = left("role", lit(1))
    row = struct(
        "position",
        "turn",
        "role",
        "digest",
        "fault",
        when(role_initial.isin(*"sua"), role_initial).otherwise("?").alias("initial"),
        coalesce(left("fault", lit(1)), lit(SOUND)).alias("fault_initial"),
    )
    blocks = flagged_turns.groupBy(
        "conv_id",
        expr(f"(position - 1) div {block_turns}").alias("node"),
        expr(f"(position_total - 1) div {block_turns} + 1").alias("n_nodes"),
    ).agg(sort_array(collect_list(row)).alias("rows"))
    roles, faults = (
        array_join(f"rows.{name}", "") for name in ("initial", "fault_initial")
    )
    boundary_flags = col("node") == 0, col("node") == col("n_nodes") - 1
    return blocks.withColumns(
        {
            "roles": roles,
            "routes": _apply_routes_udf(block_routes, roles, faults, *boundary_flags),
        }
    )


def _chain_segment_routes(stretches: list[list[dict]]) -> list[AlignmentPath]:
    return chain_paths(
        [[AlignmentPath(**route) for route in routes] for routes in stretches]
    )


def _choose_routes(nodes: DataFrame, fan_in: int, store: Materializer) -> DataFrame:
    """Replace each node's ``routes`` with the ``route`` used by its conversation's optimal repair.

    A node covering a whole conversation has only one route. Other nodes are chained in groups.
    Each group's route is chosen recursively and determines the routes of its child nodes.
    """
    child_nodes = nodes.filter(col("n_nodes") > 1)
    if child_nodes.isEmpty():
        return nodes.withColumn("route", col("routes")[0]).drop("routes")
    child_routes = sort_array(collect_list(struct("node", "routes")))["routes"]
    parent_nodes = (
        child_nodes.groupBy(
            "conv_id",
            expr(f"node div {fan_in}").alias("group"),
            expr(f"(n_nodes - 1) div {fan_in} + 1").alias("n_groups"),
        )
        .agg(child_routes.alias("members"))
        .select(
            "conv_id",
            "group",
            "n_groups",
            _apply_routes_udf(_chain_segment_routes, "members"),
        )
        .toDF("conv_id", "node", "n_nodes", "routes")
    )
    route_indices = (
        _choose_routes(store(parent_nodes, "groups"), fan_in, store)
        .select("conv_id", "node", posexplode(split("route.audit", "")))
        .selectExpr(
            "conv_id",
            f"node * {fan_in} + pos AS node",
            "ascii(col) - ascii('A') AS pick",
        )
    )
    joined = join_null_safe(nodes, route_indices, ["conv_id", "node"], "left")
    return joined.withColumn("route", expr("routes[coalesce(pick, 0)]")).drop(
        "routes", "pick"
    )


def _aggregate_edits(
    edit_batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, str, str]]:
    """Yield each conversation's id, audit string and digest from a sorted stream of edits."""
    edits = (
        edit for batch in edit_batches for edit in zip(*batch.to_pydict().values())
    )
    for conv_id, conv_edits in groupby(edits, itemgetter(0)):
        audit = bytearray()
        digest = hashlib.sha256()
        separator = b""
        for _, edit_code, line in conv_edits:
            audit += edit_code
            if line is not None:
                digest.update(separator + line)
                separator = b"\n"
        yield conv_id, audit.decode(), digest.hexdigest()


@dataclass(frozen=True)
class ConversationRepair:
    """Repair results for all conversations, available as edits, repaired turns or reports."""

    _turns: DataFrame
    _blocks: DataFrame

    def edits(self) -> DataFrame:
        """Return one row per edit, with ``step`` as a non-consecutive sort key.

        ``edit`` is K (keep), R (change role), D (delete) or I (insert). ``turn``, ``old_role`` and
        ``fault`` describe the original row, if any, and ``role`` and ``text`` the repaired one.
        """
        edit_codes = posexplode(split("route.audit", "")).alias("at", "edit")
        steps = self._blocks.select("*", edit_codes)
        offset_excluding = "length(replace(left(route.audit, at), '{}'))".format
        original_row = when(col("edit") != "I", expr(f"rows[{offset_excluding('I')}]"))
        target_initial = expr(f"substr(route.target, {offset_excluding('D')} + 1, 1)")
        role = (
            when(col("edit") == "K", col("row.role"))
            .when(col("edit") == "D", None)
            .when(target_initial == "u", "user")
            .otherwise("assistant")
        )
        # A block has at most two edits per row, plus two more if it is the last block.
        edits = steps.withColumn("row", original_row).select(
            "conv_id",
            (2 * col("rows")[0]["position"] + col("at")).alias("step"),
            "edit",
            "row.turn",
            col("row.role").alias("old_role"),
            "row.fault",
            role.alias("role"),
            when(col("edit") != "D", col("row.digest")).alias("digest"),
        )
        texts = self._turns.select("digest", "text").dropDuplicates(["digest"])
        inserts_and_deletes = edits.filter(col("digest").isNull())
        inserts_and_deletes = inserts_and_deletes.withColumn(
            "text", when(col("edit") == "I", "")
        )
        return (
            edits.join(texts, "digest").unionByName(inserts_and_deletes).drop("digest")
        )

    def conversations(self) -> DataFrame:
        """Return repaired rows: ``conv_id``, consecutive 0-based ``turn``, ``role``, ``text``."""
        repaired = (
            self.edits()
            .filter(col("edit") != "D")
            .select("conv_id", "step", "role", "text")
        )
        numbered = with_running_totals(
            repaired, ["conv_id"], ["step"], {"turn": lit(1)}
        )
        return numbered.select(
            "conv_id", (col("turn") - 1).alias("turn"), "role", "text"
        )

    def findings(self) -> DataFrame:
        """Return ``gaps``, ``FAULT_TYPES`` counts, ``illegal`` and repair ``cost`` by conversation.

        ``gaps`` counts the missing turn numbers between the minimum and maximum, and ``illegal``
        counts the invalid role transitions between adjacent rows.
        """
        previous_turns = self._blocks.filter(
            col("node") < col("n_nodes") - 1
        ).selectExpr("conv_id", "node + 1 AS node", "element_at(rows, -1) AS before")
        blocks = join_null_safe(
            self._blocks, previous_turns, ["conv_id", "node"], "left"
        )
        turn_numbers = array_compact(array_except("rows.turn", array("before.turn")))
        span = try_subtract(
            F.max(array_max("rows.turn")), F.min(array_min("rows.turn"))
        )
        roles = concat_ws("", "before.initial", "roles")

        def count_faults(fault: str) -> Column:
            return F.sum(size(F.filter("rows.fault", lambda x: x == fault))).alias(
                fault
            )

        return blocks.groupBy("conv_id").agg(
            coalesce(span - F.sum(size(turn_numbers)) + 1, lit(0)).alias("gaps"),
            *map(count_faults, FAULT_TYPES),
            F.sum(regexp_count(roles, lit(_INVALID_ROLE_PAIR_PATTERN))).alias(
                "illegal"
            ),
            F.sum("route.cost").alias("cost"),
        )

    def _audits(self) -> DataFrame:
        """Build audit strings and digests, streaming sorted edits because SHA-256 is sequential."""
        schema = "conv_id long, audit string, repaired_sha256 string"
        report_type = pa.struct(batches.arrow_schema(schema))

        def aggregate_partition(
            edit_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            reports = _aggregate_edits(edit_batches)
            while chunk := list(islice(reports, _REPORTS_PER_BATCH)):
                yield pa.RecordBatch.from_struct_array(pa.array(chunk, report_type))

        line = concat("role", lit(":"), "text").cast("binary").alias("line")
        sorted_edits = (
            self.edits().repartition("conv_id").sortWithinPartitions("conv_id", "step")
        )
        edits = sorted_edits.select("conv_id", col("edit").cast("binary"), line)
        return edits.mapInArrow(aggregate_partition, schema)

    def report(self, expected: DataFrame | None = None) -> DataFrame:
        """Return :meth:`findings` with the ``audit`` and a digest of repaired ``role:text`` lines.

        Any ``conv_id`` in ``expected`` with no turns is reported as a valid, empty conversation.
        """
        report = join_null_safe(self.findings(), self._audits(), ["conv_id"])
        if expected is None:
            return report
        expected_ids = expected.select(col("conv_id").cast("long")).distinct()
        present_ids = self._blocks.filter(col("node") == 0).select("conv_id")
        defaults = dict.fromkeys(report.columns[1:], lit(0))
        defaults |= {"audit": lit(""), "repaired_sha256": sha2(lit(""), 256)}
        missing_ids = join_null_safe(
            expected_ids, present_ids, ["conv_id"], "left_anti"
        )
        return report.unionByName(missing_ids.withColumns(defaults))


def repair_conversations(
    conversations: DataFrame,
    *,
    block_turns: int = TURNS_PER_BLOCK,
    fan_in: int = FAN_IN,
) -> ConversationRepair:
    """Find the minimum-cost edits that make each conversation's role initials match ``(s?(ua)+)?``.

    ``conversations`` has an integer ``conv_id`` and ``turn``, a ``role`` and a ``text``. Each row
    gets the first fault that applies: blank if it is empty or all whitespace, duplicate if its role
    and text appeared earlier, or truncated if it doesn't end in ``.``, ``!`` or ``?``. Blank and
    duplicate rows must be deleted. A deletion costs 4. Changing a role to user or assistant,
    inserting an empty turn and keeping a truncated turn each cost 3. Ties are broken by choosing
    the alphabetically first audit string.

    Null roles and texts are treated as empty, null turns sort first, and null ids form one
    conversation. Rows with the same turn number are ordered by role and text prefix; a repeated row
    is a duplicate. Texts may have any length. Other columns are ignored, and empty input produces
    no rows. ``block_turns`` and ``fan_in`` limit group sizes and don't affect the result.
    """
    ship_library(conversations.sparkSession)
    turns = _turns(conversations)
    with working_tables(conversations.sparkSession, "conversations") as store:
        blocks = store(_blocks(_flag_turn_faults(turns, store), block_turns), "blocks")
        return ConversationRepair(
            turns, materialize(_choose_routes(blocks, fan_in, store), "repairs")
        )
