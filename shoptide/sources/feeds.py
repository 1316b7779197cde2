"""The shop's event feeds and their declared schemas.

Every feed has ``seq``, a record's arrival sequence number. It breaks ties between equal event times
and is the only source of arrival order: row order and file order are not significant.
"""

from dataclasses import dataclass

LINE_SCHEMA = "seq bigint, line string"


@dataclass(frozen=True)
class Feed:
    """An event type's fields and the default names of its typed and raw tables."""

    table: str
    lines_table: str | None
    fields: dict[str, str]

    @property
    def schema(self) -> str:
        """The typed table's schema as a DDL string."""
        return ", ".join(
            ["seq bigint", *(f"{name} {dtype}" for name, dtype in self.fields.items())]
        )


BEHAVIOR = Feed(
    "behavior_events",
    "behavior_lines",
    {
        "user_id": "bigint",
        "item_id": "bigint",
        "category_id": "int",
        "behavior": "string",
        "epoch_s": "bigint",
    },
)
REQUESTS = Feed(
    "requests",
    "access_lines",
    {
        "ip": "string",
        "user_id": "string",
        "epoch_s": "bigint",
        "method": "string",
        "url": "string",
    },
)
AD_CLICKS = Feed(
    "ad_clicks",
    "ad_click_lines",
    {
        "user_id": "bigint",
        "ad_id": "bigint",
        "province": "string",
        "city": "string",
        "epoch_s": "bigint",
    },
)
AD_CLICK_ARRIVALS = Feed(
    "ad_click_arrivals", None, AD_CLICKS.fields | {"processed_ms": "bigint"}
)
LOGINS = Feed(
    "login_events",
    "login_lines",
    {"user_id": "bigint", "ip": "string", "event_type": "string", "epoch_s": "bigint"},
)
ORDERS = Feed(
    "order_events",
    "order_lines",
    {
        "order_id": "bigint",
        "event_type": "string",
        "tx_id": "string",
        "epoch_s": "bigint",
    },
)
RECEIPTS = Feed(
    "receipts",
    "receipt_lines",
    {"tx_id": "string", "pay_channel": "string", "epoch_s": "bigint"},
)
MARKETING = Feed(
    "marketing_events",
    None,
    {
        "user_id": "string",
        "behavior": "string",
        "channel": "string",
        "epoch_ms": "bigint",
    },
)

# Feeds ingested as text, keyed by raw table name.
TEXT_FEEDS = {
    feed.lines_table: feed
    for feed in (BEHAVIOR, REQUESTS, AD_CLICKS, LOGINS, ORDERS, RECEIPTS)
}
