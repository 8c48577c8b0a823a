"""Audits of the access log, which contains both database requests and role changes."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    explode,
    forall,
    isnotnull,
    lit,
    max_by,
    struct,
    transform,
    when,
)

from clubmart.operators.frames import fill_zeros
from clubmart.operators.joins import as_of_join
from clubmart.operators.ordered import OrderedRows
from clubmart.plans.access.policy import TEAM_POLICY, Policy

LOG_ORDER = ["logged_at", "log_id"]
TEAM_CHANGE_VERBS = ("grant", "revoke")


def get_role_changes(log_df: DataFrame) -> DataFrame:
    """Return deduplicated grants and revokes of non-null roles, with an ``is_grant`` flag."""
    role_changes_df = log_df.filter(
        col("verb").isin(*TEAM_CHANGE_VERBS) & isnotnull("role_name")
    )
    is_grant = (col("verb") == "grant").alias("is_grant")
    return role_changes_df.select(
        *LOG_ORDER, "user_name", "role_name", is_grant
    ).distinct()


def _build_role_bitmask(flags: list[Column]) -> Column:
    """Pack one flag per policy role into a bitmask, treating null as false."""
    return reduce(
        add, (when(flag, 1 << bit).otherwise(0) for bit, flag in enumerate(flags))
    )


def audit_access(
    log_df: DataFrame, role_changes_df: DataFrame, policy: Policy = TEAM_POLICY
) -> DataFrame:
    """Flag whether each request in ``log_df`` is ``allowed`` by the user's roles at request time.

    A request must have at least one target, and each target must be covered by one of those roles.
    Targets are reduced to bitmasks of their authorized roles before any shuffle.
    ``role_changes_df`` is the output of ``get_role_changes``.
    """

    def build_target_mask(target: Column) -> Column:
        requested_access = col("verb"), target["table_name"], target["column_name"]
        return _build_role_bitmask(
            [policy.allows(role, *requested_access) for role in policy.roles]
        )

    target_masks = array_distinct(transform("targets", build_target_mask)).alias(
        "needs"
    )
    requests_df = log_df.filter(~col("verb").isin(*TEAM_CHANGE_VERBS))
    requests_df = requests_df.select(*LOG_ORDER, "user_name", "verb", target_masks)

    role_flags = {
        f"holds_{index}": when(col("role_name") == role, col("is_grant"))
        for index, role in enumerate(policy.roles)
    }
    role_flags_df = role_changes_df.filter(
        col("role_name").isin(policy.roles)
    ).withColumns(role_flags)
    role_flags_df = role_flags_df.select(*LOG_ORDER, "user_name", *role_flags)

    user_mask = _build_role_bitmask([col(name) for name in role_flags])
    all_covered = forall(
        "needs", lambda target_mask: target_mask.bitwiseAND(user_mask) != 0
    )
    is_allowed = coalesce((array_size("needs") > 0) & all_covered, lit(False))
    return (
        as_of_join(
            requests_df, role_flags_df, by=["user_name"], order=LOG_ORDER, probe=log_df
        )
        .select("log_id", "logged_at", "user_name", "verb", is_allowed.alias("allowed"))
        .distinct()
    )


def role_membership_periods(log_df: DataFrame) -> DataFrame:
    """Convert grants and revokes into validity periods for each user and role.

    Granting a role the user already has, or revoking one they do not have, is a no-op.
    """
    is_grant = col("is_grant")
    was_held = col("was_held").eqNullSafe(True)
    period_start_id = when(is_grant & ~was_held, col("log_id"))
    grant_log_id = coalesce(period_start_id, "opened_by").alias("grant_log_id")
    return (
        OrderedRows.of(
            get_role_changes(log_df), LOG_ORDER, by=["user_name", "role_name"]
        )
        .with_last_before({"was_held": is_grant})
        .with_last_before({"opened_by": period_start_id})
        .result()
        .filter(is_grant != was_held)
        .groupBy(grant_log_id, "user_name", "role_name")
        .agg(
            F.min("logged_at").alias("valid_from"),
            F.max(when(~is_grant, col("logged_at"))).alias("valid_to"),
        )
    )


def unused_privileges(log_df: DataFrame, policy: Policy = TEAM_POLICY) -> DataFrame:
    """Report the usage count and last use of each verb granted to each current team member."""
    role_changes_df = get_role_changes(log_df)
    granted_verbs = coalesce(
        *(
            when(col("role_name") == role, lit(policy.verbs(role)))
            for role in policy.roles
        )
    )
    privileges_df = (
        role_changes_df.groupBy("user_name", "role_name")
        .agg(max_by("is_grant", struct(*LOG_ORDER)).alias("is_held"))
        .filter("is_held")
        .select("user_name", explode(granted_verbs).alias("verb"))
        .distinct()
    )
    usage_df = (
        audit_access(log_df, role_changes_df, policy)
        .filter("allowed")
        .groupBy("user_name", "verb")
        .agg(
            count("*").alias("allowed_requests"),
            F.max("logged_at").alias("last_used_at"),
        )
    )
    report_df = fill_zeros(
        privileges_df.join(usage_df, ["user_name", "verb"], "left"), "allowed_requests"
    )
    return report_df.withColumn("is_unused", col("allowed_requests") == 0)
