"""Learner accounts and names.

Accounts are keyed by e-mail as exact text. When several records share an
e-mail, the one with the least (surname, name) by code point wins, a NULL
ordering after any text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlog.defaults import TENANTS
from learnlog.functions.actors import folded, folded_login, login_of


def _null_last(c: str) -> Column:
    # (is_null, value): text sorts before NULL; strings compare by UTF-8 bytes,
    # which is code-point order.
    return F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v"))


def account_dedup(accounts: DataFrame) -> DataFrame:
    """One row per e-mail: name and surname of the least record, and the record count."""
    key = F.struct(_null_last("surname").alias("s"), _null_last("name").alias("f"))
    return accounts.groupBy("email").agg(
        F.min_by(F.struct("name", "surname"), key).alias("_pick"),
        F.count(F.lit(1)).alias("records"),
    ).select("email", F.col("_pick.name").alias("name"), F.col("_pick.surname").alias("surname"), "records")


def actor_names(log_actors: DataFrame, accounts: DataFrame, tenants: Sequence[str] = TENANTS) -> DataFrame:
    """First and last name for every distinct actor id.

    `log_actors` holds an `actor_id` column. The e-mail is the id without its
    tenant suffix; accounts are reduced to one record per e-mail before the
    join, so the join never multiplies actors.
    """
    actors = log_actors.select("actor_id").distinct().withColumn("email", login_of(F.col("actor_id"), tenants))
    names = account_dedup(accounts).select("email", F.col("name").alias("first_name"), F.col("surname").alias("last_name"))
    return actors.join(names, "email", "left").select("actor_id", "email", "first_name", "last_name")


def account_reconciliation(log_actors: DataFrame, accounts: DataFrame, tenants: Sequence[str] = TENANTS) -> DataFrame:
    """Learners of the log against the account table, one row per login on either side.

    Logins are compared without outer spaces and without case in A to Z, actor ids also
    without their tenant. actors and emails count the different texts behind a login, and
    linked_actors the actors whose names `actor_names` finds. status is 'no_answers',
    'no_account', 'linked' when all actors are, else 'inexact': an account is there, but
    its spelling or the actor's tenant keeps them apart.
    """
    emails = accounts.select("email").distinct()
    exact = emails.withColumn("_exact", F.lit(True))
    actors = log_actors.select("actor_id").distinct().withColumn("email", login_of(F.col("actor_id"), tenants))
    learners = (actors.join(exact, "email", "left").groupBy(folded_login(F.col("actor_id"), tenants).alias("login"))
                .agg(F.count(F.lit(1)).alias("actors"), F.count("_exact").alias("linked_actors")))
    owners = emails.groupBy(folded(F.col("email")).alias("login")).agg(F.count(F.lit(1)).alias("emails"))
    counts = learners.join(owners, "login", "full_outer").na.fill(0)
    status = (F.when(F.col("actors") == 0, "no_answers").when(F.col("emails") == 0, "no_account")
              .when(F.col("linked_actors") == F.col("actors"), "linked").otherwise("inexact"))
    return counts.select("login", "actors", "linked_actors", "emails", status.alias("status"))
