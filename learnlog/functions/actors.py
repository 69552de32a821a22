"""Actor ids: a login followed by a tenant suffix such as '@lsf'. A login may
itself be an e-mail address, so an id can hold two '@'. Suffixes are compared
as exact text: no trimming and no case folding."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_tenant(actor_id: Column, suffix: str | None) -> Column:
    """True when the actor belongs to the tenant; a None suffix admits every actor."""
    if suffix is None:
        return F.lit(True)
    return actor_id.endswith(F.lit(suffix))


def tenants_of(actor_id: Column, suffixes: Sequence[str]) -> Column:
    """Array of the listed tenant suffixes that end the actor id."""
    return F.filter(F.array(*[F.lit(s) for s in suffixes]), lambda s: actor_id.endswith(s))


def login_of(actor_id: Column, suffixes: Sequence[str]) -> Column:
    """The actor id without its tenant suffix (the longest one that matches), else NULL."""
    ordered = sorted(suffixes, key=len, reverse=True)
    expr = None
    for s in ordered:
        stripped = F.left(actor_id, F.length(actor_id) - F.lit(len(s)))
        cond = actor_id.endswith(F.lit(s))
        expr = F.when(cond, stripped) if expr is None else expr.when(cond, stripped)
    return expr


def folded(text: Column) -> Column:
    """The text without outer spaces (U+0020) and with A to Z in lower case."""
    return F.translate(F.btrim(text, F.lit(" ")), ascii_uppercase, ascii_lowercase)


def folded_login(actor_id: Column, suffixes: Sequence[str]) -> Column:
    """The folded actor id without its tenant suffix, if it has one, folded again."""
    own = folded(actor_id)
    return folded(F.coalesce(login_of(own, [s.lower() for s in suffixes]), own))
