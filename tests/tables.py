"""Small source tables for tests. All names, addresses, numbers and emails are synthetic."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealertally.sources.schemas import BUSINESS_NAMES, SCHEMAS

MARCH = "March 2026 M"
APRIL = "April 2026 M"
WEEK = "APR26D"
SUBJECT = "Commission Payment File Generation"

_CURRENT_VERSION = {"createdate": "2020-01-01", "removedate": "2200-01-01"}
_ALWAYS_EFFECTIVE = {
    "effectivestartdate": "2020-01-01",
    "effectiveenddate": "2200-01-01",
}
_FACT_DEFAULTS = {"partner_code": "IP_1", "period": APRIL, "feed": "PAYM"}
_TRANSACTION_DEFAULTS = {
    **_FACT_DEFAULTS,
    "order_id": "O1",
    "line_number": 1,
    "subline_number": 1,
    "event_type": "ET_CONN_UPFR",
}


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _coerce_value(value, arrow_type):
    if value is None:
        return None
    if pa.types.is_decimal(arrow_type):
        return Decimal(str(value))
    if pa.types.is_timestamp(arrow_type):
        return utc(value)
    return date.fromisoformat(value) if pa.types.is_date(arrow_type) else value


def _normalise_value(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, datetime):
        return f"{value.astimezone(UTC):%Y-%m-%d %H:%M:%S}"
    return value.isoformat() if isinstance(value, date) else value


def values(df, *columns):
    """Collect the given columns as a sorted list of tuples (scalars if one column is given), nulls first."""
    rows = [
        tuple(map(_normalise_value, row))
        for row in df.select(*(columns or df.columns)).collect()
    ]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


class Tables:
    """Source table builder that accepts business column names and fills in defaults for omitted values."""

    def __init__(self, folder):
        self.folder = Path(folder)
        self.rows = {name: [] for name in SCHEMAS}

    def add(self, table, defaults, overrides):
        source_names = {
            business: source
            for source, business in BUSINESS_NAMES.get(table, {}).items()
        }
        self.rows[table].append(
            {
                source_names.get(name, name): value
                for name, value in {**defaults, **overrides}.items()
            }
        )
        return self

    def write(self):
        self.folder.mkdir(parents=True, exist_ok=True)
        for name in SCHEMAS:
            pq.write_table(self.arrow(name), self.folder / f"{name}.parquet")
        return str(self.folder)

    def arrow(self, name):
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        rows = [
            {
                key: _coerce_value(value, schema.field(key).type)
                for key, value in row.items()
            }
            for row in self.rows[name]
        ]
        return pa.Table.from_pylist(rows, schema)

    def sale(self, **overrides):
        dates = {"accounting_date": "2026-04-10", "compensation_date": "2026-04-11"}
        return self.add(
            "sales_activity",
            {**_TRANSACTION_DEFAULTS, **dates, "data_source": "Web Shop"},
            overrides,
        )

    def credit(self, credit_type="CT_CVSA_TARIFF", amount=10, **overrides):
        return self.add(
            "credits",
            {
                **_TRANSACTION_DEFAULTS,
                "credit_type": credit_type,
                "credit_amount": amount,
            },
            overrides,
        )

    def deposit(self, amount, **overrides):
        return self.add(
            "deposits",
            {
                **_FACT_DEFAULTS,
                "deposit_amount": amount,
                "earning_groups": "EG",
                "line_desc": "Voice",
            },
            overrides,
        )

    def incentive(self, amount, **overrides):
        return self.add(
            "incentives",
            {
                **_FACT_DEFAULTS,
                "incentive_amount": amount,
                "incentive_name": "IR_MCAL_IP_CVSA",
            },
            overrides,
        )

    def price(self, start, end, **overrides):
        offer = {
            "mdlt_name": "LT_MCAL_CVSA_NEW",
            "partner_code": "IP_1",
            "tariff_code": "T1",
            "commitment_type": "New Contract",
            "reward_type": "Tariff",
        }
        row = {
            "id": len(self.rows["pricebook"]),
            "effective_start_dt": start,
            "effective_end_dt": end,
        }
        return self.add("pricebook", {**offer, **row}, overrides)

    def partner(self, partner_id="1", **overrides):
        row = {
            "payeeseq": len(self.rows["participants"]),
            "partner_id": partner_id,
            "lastname": f"Shop {partner_id}",
        }
        return self.add(
            "participants",
            {
                **_CURRENT_VERSION,
                **_ALWAYS_EFFECTIVE,
                **row,
                "firstname": "",
                "vat_fraction": 0.2,
            },
            overrides,
        )

    def period(self, name, start, end, **overrides):
        row = {
            "periodseq": len(self.rows["pay_periods"]),
            "name": name,
            "startdate": start,
            "enddate": end,
        }
        return self.add("pay_periods", {**_CURRENT_VERSION, **row}, overrides)

    def entry(self, tree, **overrides):
        seq = len(self.rows["classifiers"])
        membership = {
            "categoryclassifiersseq": seq,
            "classifierseq": seq,
            "tree_name": tree,
        }
        self.add("category_classifiers", _CURRENT_VERSION, membership)
        return self.add(
            "classifiers",
            {**_CURRENT_VERSION, **_ALWAYS_EFFECTIVE, "classifierseq": seq},
            overrides,
        )

    def mapping(
        self,
        *credit_types,
        event="ET_CONN_UPFR",
        lob="CVSA",
        service="PAYM",
        **overrides,
    ):
        attributes = {
            "genericattribute1": event,
            "genericattribute3": "EG",
            "genericattribute4": lob,
        }
        for credit_type in credit_types:
            self.entry(
                "CREDIT MAPPINGS",
                name=credit_type,
                genericattribute5=service,
                **attributes,
                **overrides,
            )
        return self

    def event_type(self, name, **overrides):
        row = {"datatypeseq": len(self.rows["event_types"]), "eventtypeid": name}
        return self.add("event_types", {**_CURRENT_VERSION, **row}, overrides)

    def ledger_code(self, group="EG", code="GL1", vat_code=1, **overrides):
        return self.entry(
            "GL STRINGS",
            genericattribute1=group,
            genericattribute4=code,
            genericnumber2=vat_code,
            **overrides,
        )

    def file(self, name, content, landed="2026-05-06 09:00"):
        return self.add(
            "approval_emails",
            {"source_file": name, "landed_ts": landed, "content": content},
            {},
        )

    def mail(
        self,
        name,
        subject,
        received="2026-05-06T08:30:00Z",
        landed="2026-05-06 09:00",
        body="<p>Approved</p>",
    ):
        return self.file(name, mail_json(subject, received, body), landed)

    def trigger(self, run_id, name, run_timestamp, kind="Monthly"):
        row = {
            "run_id": run_id,
            "period_name": name,
            "period_type": kind,
            "run_timestamp": run_timestamp,
        }
        return self.add("run_triggers", row, {})

    def days(self, holiday_flag, *dates):
        for day in dates:
            self.add(
                "holiday_calendar",
                {"calendar_date": day, "holidayflag": holiday_flag},
                {},
            )
        return self


def mail_json(subject, received="2026-05-06T08:30:00Z", body="<p>Approved</p>"):
    payload = {
        "mail_from": "payables@finance.example",
        "mail_subject": subject,
        "mail_body": body,
        "mail_received": received,
    }
    return json.dumps(payload, indent=2)
