"""Rule sets and the intent taxonomy as plan-time literals.

Both tables are small, fixed configuration dimensions.  They are read once,
their size is checked against a hard bound, and they become literal Column
expressions (``CASE WHEN`` chains and literal maps).  That keeps every lookup
inside whole-stage codegen with no join at all; a table beyond the bound is
rejected instead of silently being pulled onto the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadline.functions.text import matches

MAX_CONFIG_ROWS = 10_000


def _bounded_rows(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_CONFIG_ROWS + 1).collect()
    if len(rows) > MAX_CONFIG_ROWS:
        raise ValueError(f"{what} has more than {MAX_CONFIG_ROWS} rows; it is not a configuration table")
    return rows


@dataclass(frozen=True)
class Rule:
    priority: int
    label: str
    pattern: str


class RuleBook:
    """The ``intent_rules`` table grouped by rule set, each ordered by priority."""

    def __init__(self, intent_rules: DataFrame):
        rows = _bounded_rows(intent_rules.select("ruleset", "priority", "label", "pattern"), "intent_rules")
        sets: dict[str, list[Rule]] = {}
        for r in rows:
            if r["ruleset"] is None or r["pattern"] is None:
                continue
            sets.setdefault(r["ruleset"], []).append(Rule(int(r["priority"] or 0), r["label"], r["pattern"]))
        for rules in sets.values():
            rules.sort(key=lambda x: (x.priority, x.label or "", x.pattern))
        self._sets = sets

    def rules(self, ruleset: str) -> list[Rule]:
        return list(self._sets.get(ruleset, []))

    def single_pattern(self, ruleset: str) -> str | None:
        rules = self.rules(ruleset)
        if not rules:
            return None
        # One rule set may be split over several rows; any of them matching counts.
        return "|".join(f"(?:{r.pattern})" for r in rules)

    def words(self, ruleset: str) -> list[str]:
        return sorted({r.pattern for r in self.rules(ruleset)})

    def phrases_by_label(self, ruleset: str) -> dict[str, list[str]]:
        out: dict[str, set[str]] = {}
        for r in self.rules(ruleset):
            out.setdefault(r.label, set()).add(r.pattern)
        return {k: sorted(v) for k, v in out.items()}


def first_match_label(text: Column, rules: list[Rule]) -> Column:
    """Label of the first rule (by priority) whose pattern matches ``text``; NULL if none."""
    out = F.lit(None).cast("string")
    for r in reversed(rules):
        out = F.when(matches(text, r.pattern), F.lit(r.label)).otherwise(out)
    return out


def any_match(text: Column, pattern: str | None) -> Column:
    """True when ``pattern`` matches ``text``; false for NULL text or a missing rule set."""
    if pattern is None:
        return F.lit(False)
    return matches(text, pattern)


class Taxonomy:
    """The intent dimension as literal lookup maps."""

    def __init__(self, taxonomy: DataFrame, general_intent: str = "general_feedback"):
        rows = _bounded_rows(
            taxonomy.select("intent", "default_routing", "sensitive", "canned_reply"), "taxonomy"
        )
        rows = [r for r in rows if r["intent"] is not None]
        self.intents: list[str] = sorted({r["intent"] for r in rows})
        self.general_intent = general_intent
        self._routing = {r["intent"]: r["default_routing"] for r in rows}
        self._sensitive = {r["intent"]: bool(r["sensitive"]) for r in rows}
        self._canned = {r["intent"]: r["canned_reply"] for r in rows}

    @staticmethod
    def _map(values: dict) -> Column:
        if not values:
            return F.create_map().cast("map<string,string>")
        items = []
        for k in sorted(values):
            items += [F.lit(k), F.lit(values[k])]
        return F.create_map(*items)

    def is_known(self, intent: Column) -> Column:
        return F.coalesce(intent.isin(self.intents), F.lit(False)) if self.intents else F.lit(False)

    def valid_intent(self, intent: Column) -> Column:
        """The intent when it is a taxonomy intent (exact match), else the general intent."""
        return F.when(self.is_known(intent), intent).otherwise(F.lit(self.general_intent))

    def sensitive(self, intent: Column) -> Column:
        """Sensitivity of a taxonomy intent; false for unknown intents."""
        return F.coalesce(self._map(self._sensitive)[intent], F.lit(False))

    def sensitive_or_null(self, intent: Column) -> Column:
        return self._map(self._sensitive)[intent]

    def default_routing(self, intent: Column) -> Column:
        """Default routing of a taxonomy intent; NULL for unknown intents."""
        return self._map(self._routing)[intent]

    def canned_reply(self, intent: Column) -> Column:
        return self._map(self._canned)[intent]

    def intents_array(self) -> Column:
        return F.array(*[F.lit(i) for i in self.intents]).cast("array<string>")
