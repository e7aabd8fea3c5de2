"""Local variables for Spark SQL expressions."""

from __future__ import annotations


def let_sql(body: str, **bindings: str) -> str:
    """Wrap ``body`` in named let bindings, each evaluated once and in order.

    Spark does not eliminate common subexpressions inside array lambdas, so an array defined
    outside a lambda but referenced inside it would otherwise be recomputed for every element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body
