"""Exchange-suffixed symbols from numeric instrument codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..market import STOCK_SUFFIX_RULES, SYMBOL_WIDTH


def padded_code(code: Column) -> Column:
    """Decimal text of the code, left-padded with zeros to six characters, never cut."""
    text = code.cast("string")
    return F.lpad(text, F.greatest(F.length(text), F.lit(SYMBOL_WIDTH)), "0")


def _prefix_table(rules) -> dict[int, dict[str, str]]:
    """Prefix -> suffix maps by prefix length; rules must not give one prefix two suffixes."""
    table: dict[int, dict[str, str]] = {}
    for prefixes, suffix in rules:
        for p in prefixes:
            for q, other in ((q, s) for m in table.values() for q, s in m.items()):
                if (q.startswith(p) or p.startswith(q)) and other != suffix:
                    raise ValueError(f"prefix rules {p!r} and {q!r} overlap with different suffixes")
            table.setdefault(len(p), {})[p] = suffix
    return table


def suffixed_symbol(code: Column, rules=STOCK_SUFFIX_RULES) -> Column:
    """Symbol for a code by its prefix rule; null when no rule matches.

    A code that already carries a suffix (contains a dot) is returned unchanged.
    The rules are looked up in small literal maps keyed by the code's first
    characters, which keeps the per-row expression short.
    """
    text = padded_code(code)
    lookups = []
    for length, mapping in sorted(_prefix_table(rules).items(), reverse=True):
        m = F.create_map(*[F.lit(x) for kv in sorted(mapping.items()) for x in kv])
        lookups.append(F.element_at(m, F.substring(text, 1, length)))
    suffix = lookups[0] if len(lookups) == 1 else F.coalesce(*lookups)
    return F.when(text.contains("."), text).otherwise(F.concat(text, suffix))
