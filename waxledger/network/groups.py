"""Link accounts by shared email address and assign canonical names to groups of users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.functions.text import normalize_email
from waxledger.operators.graph import connected_components
from waxledger.operators.joins import join_on
from waxledger.runtime.scratch import materialize
from waxledger.schema import USER_KEY


def relabel_groups(
    members: DataFrame, label_col: str, name_col: str, size_col: str
) -> DataFrame:
    """Replace an arbitrary group label with the group's minimum user name and its size."""
    groups = members.groupBy(label_col).agg(
        F.min("user_name").alias(name_col), F.count("*").alias(size_col)
    )
    return join_on(members, groups, [label_col]).drop(label_col)


def find_linked_accounts(raw_users: DataFrame) -> DataFrame:
    """Assign every user name to a group linked, directly or transitively, by shared emails."""
    valid_users = raw_users.dropna(subset=USER_KEY)
    user_emails = materialize(
        valid_users.select(
            *USER_KEY, normalize_email(F.col("email")).alias("email")
        ).distinct()
    )
    # Linking each account to the minimum user name for its email yields the same components as
    # linking every pair of accounts that share the email.
    representatives = user_emails.groupBy("email").agg(F.min("user_name").alias("dst"))
    edges = join_on(user_emails, representatives, ["email"]).selectExpr(
        "user_name AS src", "dst"
    )
    components = connected_components(materialize(edges.filter("src != dst"))).toDF(
        *USER_KEY, "label"
    )
    account_groups = relabel_groups(components, "label", "group_name", "n_accounts")
    accounts = user_emails.select(*USER_KEY).distinct()
    return accounts.join(account_groups, USER_KEY, "left").selectExpr(
        *USER_KEY,
        "coalesce(group_name, user_name) AS group_name",
        "coalesce(n_accounts, 1) AS n_accounts",
    )
