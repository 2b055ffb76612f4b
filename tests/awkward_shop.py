"""Generate input tables with a high proportion of edge cases.

All data is synthetic, including the intentionally malformed JSON.
"""

from __future__ import annotations

import json
import math
import random
from pathlib import Path
from typing import Any

from tests.helpers import append_input_file
from visitloom.features.customers import SEGMENT_MEASURES
from visitloom.sources.schemas import SESSION_STRUCTS

# Boundary dates of every standard period, adjacent dates, and a few mid-period dates.
EDGE_CASE_DATES = (
    "20160731 20160801 20160807 20160808 20161231 20170101 20170214 20170331 20170401 20170630"
    " 20170701 20170702 20170715 20170731 20170801 20170802"
).split()

EDGE_CASE_STRINGS = (
    "a",
    "A",
    " a ",
    "",
    "(not set)",
    'x,"y"\\',
    "line\r\nbreak",
    "Ａ",
    "\U0001f6d2",
    "null",
)


class EdgeCaseDataGenerator:
    def __init__(self, seed: int = 7) -> None:
        self.random = random.Random(seed)

    def pick(self, *values: Any) -> Any:
        """Return a random choice from ``values``, or None with 15% probability."""
        return None if self.random.random() < 0.15 else self.random.choice(values)

    def visitor(self) -> str:
        """Return a visitor ID. 1 and 12 can collide on session key; 007 is a hot key (1/3 of rows)."""
        if self.random.random() < 1 / 3:
            return "007"
        return self.random.choice(
            ["1", "12", *[str(self.random.randrange(13, 160))] * 8]
        )

    def product(self) -> dict:
        return {
            "productSKU": self.pick(*"PQRSTU"),
            "v2ProductName": self.pick("mug", "Mug"),
            "productQuantity": self.pick(-2, 0, 1, 1, 3),
            "productPrice": self.pick(990_000, 5_000_000_000),
        }

    def hit(self) -> dict:
        return {
            "hitNumber": self.pick(1, 2, 3, 7),
            "time": self.pick(0, 59_999, 60_000, 300_000, 900_000),
            "hour": self.pick(0, 23),
            "minute": self.pick(0, 59),
            "type": self.pick("PAGE", "PAGE", "EVENT", "page"),
            "isEntrance": self.pick(True, False, None),
            "isExit": self.pick(True, False, None),
            "page": self.pick(
                {
                    "pagePath": self.pick(*EDGE_CASE_STRINGS),
                    "pageTitle": self.pick("t" * 5000),
                }
            ),
            "eventInfo": self.pick(
                {
                    "eventCategory": self.pick(*EDGE_CASE_STRINGS),
                    "eventAction": self.pick(*EDGE_CASE_STRINGS),
                }
            ),
            "transaction": self.pick(
                {
                    "transactionId": self.pick("T1", "t1"),
                    "transactionRevenue": self.pick(1, 2**33),
                }
            ),
            "item": self.pick(
                {
                    "productName": self.pick(*EDGE_CASE_STRINGS),
                    "itemRevenue": self.pick(5),
                }
            ),
            "eCommerceAction": self.pick(
                {"action_type": self.pick("6", "6", "2", "6 ")}
            ),
            "product": self.pick(
                [self.product() for _ in range(self.random.randrange(4))]
            ),
        }

    def session(self) -> dict:
        revenue = self.pick(None, None, 0, -10_000, 2**32, self.random.randrange(10**8))
        pageviews = self.pick(-1, 0, 1, 1, 2, 5, 6, 10, 11)
        totals = {
            "visits": self.pick(-1, 0, 1, 2, 5, 6, 10, 11),
            "hits": self.pick(pageviews and pageviews + self.random.randrange(3)),
            "pageviews": pageviews,
            "timeOnSite": self.pick(self.random.randrange(2000)),
            "bounces": self.pick(0, 1),
            "transactions": (
                self.pick(1, 2) if revenue else self.pick(None, None, 0, -1)
            ),
            "transactionRevenue": revenue,
            "totalTransactionRevenue": self.pick(revenue),
        }
        traffic_source = {
            "source": self.pick(*EDGE_CASE_STRINGS),
            "medium": self.pick("organic", "cpc", "CPC", "referral"),
            "campaign": self.pick("", "(not set)"),
        }
        return {
            "fullVisitorId": self.visitor(),
            "visitId": self.random.choice(
                [3, 23, -64, 0, 2**40, self.random.randrange(300)]
            ),
            "date": self.random.choice(EDGE_CASE_DATES),
            "totals": self.pick(totals),
            "trafficSource": self.pick(traffic_source),
            "device": self.pick(
                {"deviceCategory": self.pick("desktop", "mobile", "tablet", "")}
            ),
            "geoNetwork": self.pick(
                {"country": self.pick("United States", *EDGE_CASE_STRINGS)}
            ),
            "hits": self.pick([self.hit() for _ in range(self.random.randrange(6))]),
        }

    def sessions(self, count: int) -> list[dict]:
        """Generate shuffled sessions, including some duplicates and one heavily repeated row."""
        rows = [self.session() for _ in range(count)]
        rows += (
            self.random.sample(rows, count // 10)
            + [{**rows[0], "date": "20170214"}] * 40
        )
        return self.random.sample(rows, len(rows))

    def json_text(self, value: Any) -> str | None:
        text = json.dumps(
            self._loosened(value),
            ensure_ascii=self.random.random() < 0.5,
            indent=self.random.choice([None, 1]),
        )
        if self.random.random() < 0.8:
            return text
        malformed = (
            text[:-1],
            text.replace('"', "'"),
            f"[{text}]",
            f"{text} x",
            text * 2,
            "",
            "n/a",
        )
        return self.pick(*malformed)

    def _loosened(self, value: Any) -> Any:
        if isinstance(value, list):
            return [self._loosened(element) for element in value]
        if isinstance(value, dict):
            extra = self.pick(
                {"newVisits": 1}, {"browser": "b"}, {"more": {"x": {"y": None}}}, {}
            )
            return {
                key: self._loosened(field)
                for key, field in {**value, **(extra or {})}.items()
            }
        if isinstance(value, int) and self.random.random() < 0.3:
            return self.pick(
                str(value), str(value), "n/a", 1.5, f" {value}", 2**63, [value]
            )
        return value

    def export(self, session: dict) -> dict:
        json_fields = {
            name: self.json_text(session[name]) for name in [*SESSION_STRUCTS, "hits"]
        }
        return {**session, **json_fields}

    def scored_visit(self) -> dict:
        model = self.random.choice(["m", "M", "no buyers"])
        return {
            "fullVisitorId": self.visitor(),
            "visitId": 1,
            "model": model,
            "transactions": None if model == "no buyers" else self.pick(0, 1, 2),
            "transactionRevenue": (
                100_000 if model == "no buyers" else self.pick(-1, 25 * 10**6)
            ),
            "probability": self.pick(
                0.0, 0.5, 1.0, 1.5, math.nan, *[self.random.random()] * 4
            ),
            "estimate": self.pick(
                -25.0, math.inf, math.nan, *[self.random.uniform(-9, 90)] * 4
            ),
            "item_id": self.pick(
                *[f"{sku}_{name}" for sku in "PQRSZ" for name in ("mug", "Mug")]
            ),
            "confidence": self.pick(
                -1.0, 2.0, math.inf, math.nan, self.random.random()
            ),
        }

    def scenario(self, scenario_id: int) -> dict:
        return {
            "scenario_id": scenario_id,
            "day_of_week": self.pick(1, 7),
            "month": self.pick(2, 12),
            "source": self.pick("a", "never seen"),
            "medium": self.pick("cpc"),
            "campaign": self.pick("", "never seen"),
            "normalized_users": self.pick(0.0, math.nan),
            "normalized_pageviews": self.pick(1.0, math.inf),
        }


def write_edge_case_dataset(data_dir: Path) -> None:
    gen = EdgeCaseDataGenerator()
    for _ in range(3):
        append_input_file(data_dir, "web_sessions", gen.sessions(250))
        append_input_file(
            data_dir, "session_exports", [gen.export(row) for row in gen.sessions(100)]
        )
    for table_name in ("purchase_score_log", "revenue_score_log", "item_score_log"):
        append_input_file(
            data_dir, table_name, [gen.scored_visit() for _ in range(900)]
        )
    append_input_file(
        data_dir, "campaign_scenarios", [gen.scenario(i) for i in range(300)]
    )

    # Centroids 2 and 3 are identical, and centroid 9 is too distant to be assigned any customers.
    centroids = {
        1: (0, 0, 0, 0),
        2: (9, 1, 9, 900),
        3: (9, 1, 9, 900),
        5: (4000, 1, 4000, 0),
    }
    centroid_rows = [
        {
            "centroid_id": centroid_id,
            "feature": feature,
            "numerical_value": float(value),
        }
        for centroid_id, coordinates in {**centroids, 9: (1e9, 0, 0, 0)}.items()
        for feature, value in zip(SEGMENT_MEASURES, coordinates)
    ]
    append_input_file(data_dir, "segment_centres", centroid_rows)
