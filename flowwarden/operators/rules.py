"""Priority-ordered threshold rules that map a window's measures to a verdict."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from flowwarden.schema import ALERT_COLUMNS, BENIGN
from flowwarden.settings import Thresholds

# Fixed thresholds, or a struct column with the same fields for per-row thresholds.
ThresholdsLike = Thresholds | Column


@dataclass(frozen=True)
class Rule:
    """An attack detection rule. It matches if any measure in ``triggers`` reaches the threshold it maps to."""

    name: str
    label_id: int
    triggers: Mapping[str, str]

    def holds(self, thresholds: ThresholdsLike) -> Column:
        """Return whether a row's measures match the rule. A null measure never meets a threshold."""
        values = (
            asdict(thresholds) if isinstance(thresholds, Thresholds) else thresholds
        )
        return reduce(
            operator.or_,
            (
                col(measure) >= values[setting]
                for measure, setting in self.triggers.items()
            ),
        )


# Rules in descending priority order, with the label ids stored in the alert table.
RULES = (
    Rule("Heartbleed", 14, {"heartbleed_votes": "hb_votes"}),
    Rule("Infiltration", 13, {"infiltration_votes": "infl_votes"}),
    Rule("Web_Attack_SQL_Injection", 12, {"web_sql_votes": "web_votes"}),
    Rule("Web_Attack_XSS", 11, {"web_xss_votes": "web_votes"}),
    Rule("Web_Attack_Brute_Force", 10, {"web_bf_votes": "web_votes"}),
    Rule("Bot", 9, {"bot_votes": "bot_votes"}),
    Rule("PortScan", 2, {"unique_dst_ports": "portscan_ports"}),
    Rule("DoS_HighRate", 1, {"flow_count": "dos_flows", "pkt_count": "dos_pkts"}),
)
PORT_SCAN, FLOOD = RATE_RULES = RULES[-2:]
BENIGN_ID = 0


def any_rule_matches(
    thresholds: ThresholdsLike, rules: Sequence[Rule] = RULES
) -> Column:
    """Return whether a row's measures match any rule; never null."""
    return coalesce(
        reduce(operator.or_, (rule.holds(thresholds) for rule in rules)), lit(False)
    )


def build_verdict_columns(
    thresholds: ThresholdsLike, rules: Sequence[Rule] = RULES
) -> tuple[Column, Column]:
    """Return the label id and name of the first matching rule, defaulting to those of ``BENIGN``."""
    match_index = coalesce(
        *(when(rule.holds(thresholds), i) for i, rule in enumerate(rules)),
        lit(len(rules))
    )
    ids = lit([rule.label_id for rule in rules] + [BENIGN_ID])
    names = lit([rule.name for rule in rules] + [BENIGN])
    return ids[match_index], names[match_index]


def evaluate_rules(
    windows: DataFrame, thresholds: ThresholdsLike, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add a verdict to every window. The alert columns come first, in alert table order."""
    label_id, name = build_verdict_columns(thresholds, rules)
    evaluated = windows.withColumns(
        {"rule_label_id": label_id, "rule_attack_name": name}
    )
    alert_cols = [column for column in ALERT_COLUMNS if column in evaluated.columns]
    return evaluated.select(
        *alert_cols,
        *(column for column in evaluated.columns if column not in alert_cols)
    )


def generate_alerts(
    windows: DataFrame, thresholds: ThresholdsLike, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return the windows that match a rule, with their verdicts."""
    return evaluate_rules(
        windows.filter(any_rule_matches(thresholds, rules)), thresholds, rules
    )
