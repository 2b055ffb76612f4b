"""Input table schemas. Monetary values are in micros and ``date`` is a ``yyyyMMdd`` string."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_STRING = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_BOOLEAN = BooleanType()


def _build_struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _extend_struct(record: StructType, **fields: DataType) -> StructType:
    return StructType([*record, *_build_struct(**fields)])


SESSION_STRUCTS = {
    "totals": _build_struct(
        visits=_LONG,
        hits=_LONG,
        pageviews=_LONG,
        timeOnSite=_LONG,
        bounces=_LONG,
        transactions=_LONG,
        transactionRevenue=_LONG,
        totalTransactionRevenue=_LONG,
    ),
    "trafficSource": _build_struct(source=_STRING, medium=_STRING, campaign=_STRING),
    "device": _build_struct(deviceCategory=_STRING),
    "geoNetwork": _build_struct(country=_STRING),
}

# The session structs plus fields that are present in only part of the JSON delivery history.
SCHEMA_DRIFT_STRUCTS = {
    **SESSION_STRUCTS,
    "totals": _extend_struct(SESSION_STRUCTS["totals"], newVisits=_LONG),
    "device": _extend_struct(SESSION_STRUCTS["device"], browser=_STRING),
}

PRODUCT_SCHEMA = _build_struct(
    productSKU=_STRING, v2ProductName=_STRING, productQuantity=_LONG, productPrice=_LONG
)

HIT_SCHEMA = _build_struct(
    hitNumber=_LONG,
    time=_LONG,
    hour=_LONG,
    minute=_LONG,
    type=_STRING,
    isEntrance=_BOOLEAN,
    isExit=_BOOLEAN,
    page=_build_struct(pagePath=_STRING, pageTitle=_STRING),
    eventInfo=_build_struct(
        eventCategory=_STRING, eventAction=_STRING, eventLabel=_STRING
    ),
    transaction=_build_struct(transactionId=_STRING, transactionRevenue=_LONG),
    item=_build_struct(
        productName=_STRING,
        productCategory=_STRING,
        productSKU=_STRING,
        itemRevenue=_LONG,
    ),
    eCommerceAction=_build_struct(action_type=_STRING),
    product=ArrayType(PRODUCT_SCHEMA),
)

_SESSION_ID_SCHEMA = _build_struct(
    fullVisitorId=_STRING, visitId=_LONG, visitorId=_LONG, date=_STRING
)
_SCORED_VISIT_SCHEMA = _build_struct(
    fullVisitorId=_STRING, visitId=_LONG, model=_STRING
)

WEB_SESSIONS_SCHEMA = _extend_struct(
    _SESSION_ID_SCHEMA, **SESSION_STRUCTS, hits=ArrayType(HIT_SCHEMA)
)

TABLE_SCHEMAS = {
    "web_sessions": WEB_SESSIONS_SCHEMA,
    "session_exports": _extend_struct(
        _SESSION_ID_SCHEMA, **dict.fromkeys(SESSION_STRUCTS, _STRING), hits=_STRING
    ),
    "purchase_score_log": _extend_struct(
        _SCORED_VISIT_SCHEMA, transactions=_LONG, probability=_DOUBLE
    ),
    "revenue_score_log": _extend_struct(
        _SCORED_VISIT_SCHEMA, transactionRevenue=_LONG, estimate=_DOUBLE
    ),
    "item_score_log": _build_struct(
        fullVisitorId=_STRING, item_id=_STRING, confidence=_DOUBLE
    ),
    "campaign_scenarios": _build_struct(
        scenario_id=_LONG,
        day_of_week=_LONG,
        month=_LONG,
        source=_STRING,
        medium=_STRING,
        campaign=_STRING,
        normalized_users=_DOUBLE,
        normalized_pageviews=_DOUBLE,
    ),
    "segment_centres": _build_struct(
        centroid_id=_LONG, feature=_STRING, numerical_value=_DOUBLE
    ),
}
