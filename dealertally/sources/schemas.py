"""Schemas of the commission system's exports and business names for their generic columns."""

from __future__ import annotations

from pyspark.sql.types import StructType

from dealertally.functions.money import MONEY, RATE


def _string_columns_ddl(prefix: str, *numbers: int) -> str:
    return ", ".join(f"{prefix}{number} string" for number in numbers)


_SYSTEM_TIME_DDL = "createdate timestamp, removedate timestamp"
_EFFECTIVE_DATES_DDL = "effectivestartdate date, effectiveenddate date"

SCHEMAS = {
    "sales_activity": f"""
        order_id string, line_number int, subline_number int, event_type_id string, period string,
        feed string, accounting_date date, compensation_date date, value {MONEY}, number_of_units int,
        unit_value {MONEY}, channel string, alternate_order_number string, data_source string,
        discount_type string, comments string, bill_to_cust_id string,
        {_string_columns_ddl("generic_attribute_", 1, 2, 4, 5, 6, 7, 9, 10, 11, 15, *range(20, 29))},
        generic_number_1 {MONEY}, generic_number_4 {MONEY}, generic_number_6 {MONEY},
        generic_date_6 date, generic_boolean_5 boolean,
        {_string_columns_ddl("extended_attribute_", *range(1, 11), 12, 14, 15, 16)}""",
    "credits": f"""
        order_id string, line int, subline int, event_type string, period string, feed string,
        partner_code string, credit_name string, credit_output_name string, credit_type string,
        credit_amount {MONEY}, compensation_date date, credit_generated_date timestamp,
        ga1_event_description string, gn1_cohort_id {MONEY}, gn2_payg_rev_share_rate {RATE},
        gn4_contract_active_duration_in_months {MONEY}, gn6_paid_for_contract_duration {MONEY}""",
    "incentives": f"""
        partner_code string, period string, feed string, incentive_generated_date timestamp,
        incentive_name string, incentive_output_name string, incentive_amount {MONEY}""",
    "deposits": f"""
        partner_code string, period string, feed string, deposit_generated_date timestamp,
        deposit_name string, deposit_amount {MONEY}, earning_codes string, earning_groups string,
        ga1_line_type_desc string""",
    "pricebook": f"""
        id bigint, mdlt_name string, effective_start_dt date, effective_end_dt date, value {MONEY},
        partner_code string, product_code string, tariff_code string, tenure int, reward_type string,
        commitment_type string, source_attr string""",
    "participants": f"""
        payeeseq bigint, {_EFFECTIVE_DATES_DDL}, {_SYSTEM_TIME_DDL}, userid string, firstname string, lastname string,
        {_string_columns_ddl("genericattribute", *range(1, 14))}, genericnumber1 {RATE}""",
    "pay_periods": f"""
        periodseq bigint, name string, parentseq bigint, startdate date, enddate date, {_SYSTEM_TIME_DDL}""",
    "classifiers": f"""
        classifierseq bigint, classifierid string, name string, {_EFFECTIVE_DATES_DDL}, {_SYSTEM_TIME_DDL},
        {_string_columns_ddl("genericattribute", *range(1, 8))}, genericnumber1 {RATE}, genericnumber2 int""",
    "category_classifiers": f"""
        categoryclassifiersseq bigint, classifierseq bigint, tree_name string, {_SYSTEM_TIME_DDL}""",
    "event_types": f"datatypeseq bigint, eventtypeid string, description string, {_SYSTEM_TIME_DDL}",
    "approval_emails": "source_file string, landed_ts timestamp, content string",
    "run_triggers": "run_id bigint, period_name string, period_type string, run_timestamp timestamp",
    "holiday_calendar": "calendar_date date, holidayflag string",
}

# Each fact table is exported as two feeds: pay-monthly and prepaid (pay as you go).
FEEDS = ("PAYM", "PAYG")

# Fact table -> amount column.
FACT_AMOUNTS = {
    "sales_activity": "value",
    "credits": "credit_amount",
    "incentives": "incentive_amount",
    "deposits": "deposit_amount",
}

# Inputs that trigger or schedule runs. They are read in place and never staged.
CONTROL_INPUTS = ("approval_emails", "run_triggers", "holiday_calendar")

# Versioned dimension -> (key column, name column).
VERSIONED_DIMENSIONS = {
    "participants": ("payeeseq", "lastname"),
    "pay_periods": ("periodseq", "name"),
    "classifiers": ("classifierseq", "name"),
    "category_classifiers": ("categoryclassifiersseq", "tree_name"),
}

# Identifies a sale and is the join key between credits and sales. Uses business column names.
TRANSACTION_KEY = ["order_id", "line_number", "subline_number", "event_type", "period"]

# Identifies a customer's contract across its events and periods.
CONTRACT_KEY = ["order_id", "line_number"]

# Exported column -> business name used throughout the library.
BUSINESS_NAMES = {
    "sales_activity": {
        "event_type_id": "event_type",
        "generic_attribute_1": "tariff_code",  # the SIM pack of a prepaid event
        "generic_attribute_2": "tariff_desc",
        "generic_attribute_4": "reason_text",
        "generic_attribute_5": "reason_code",
        "generic_attribute_6": "equipment_source",
        "generic_attribute_7": "recharge_key",
        "generic_attribute_9": "product_code",
        "generic_attribute_10": "product_desc",
        "generic_attribute_11": "product_group",
        "generic_attribute_15": "customer_type",
        "generic_attribute_20": "partner_code",
        "generic_attribute_21": "site_name",
        "generic_attribute_22": "service_type",
        "generic_attribute_23": "contract_type",
        "generic_attribute_24": "commitment_type",
        "generic_attribute_25": "txn_ref_no",
        "generic_attribute_26": "recharge_method",
        "generic_attribute_27": "channel_name",
        "generic_attribute_28": "customer_status",
        "generic_number_1": "tenure",
        "generic_number_4": "tariff_price",
        "generic_number_6": "addon_value",
        "generic_date_6": "disconnection_dt",  # the recharge date of a top-up
        "generic_boolean_5": "adhoc_trans",
        "extended_attribute_1": "first_name",
        "extended_attribute_2": "last_name",
        "extended_attribute_3": "iccid",
        "extended_attribute_4": "imei1",
        "extended_attribute_5": "imei2",
        "extended_attribute_6": "msisdn",
        "extended_attribute_7": "portin_msisdn",
        "extended_attribute_8": "plan_desc",
        "extended_attribute_9": "device_desc",
        "extended_attribute_10": "addon_name",
        "extended_attribute_12": "sold_by_dealer_code",
        "extended_attribute_14": "mrc",
        "extended_attribute_15": "mrc_less_vat",
        "extended_attribute_16": "triple_net",
    },
    "credits": {
        "line": "line_number",
        "subline": "subline_number",
        "ga1_event_description": "event_description",
        "gn1_cohort_id": "partner_margin",
        "gn2_payg_rev_share_rate": "revshare_rate",
        "gn4_contract_active_duration_in_months": "targeted_mrc",
        "gn6_paid_for_contract_duration": "device_cost",
    },
    "deposits": {"ga1_line_type_desc": "line_desc"},
    "participants": {
        "genericattribute1": "address1",
        "genericattribute2": "address2",
        "genericattribute3": "address3",
        "genericattribute4": "address4",
        "genericattribute5": "address5",
        "genericattribute6": "vat_number",
        "genericattribute7": "vat_location",
        "genericattribute8": "your_ref",
        "genericattribute9": "payable_ref",
        "genericattribute10": "payment_terms",
        "genericattribute11": "receivable_ref",
        "genericattribute12": "partner_id",
        "genericattribute13": "contact",
        "genericnumber1": "vat_fraction",
    },
}


class SchemaMismatchError(ValueError):
    """A declared column is missing from an export or has the wrong type."""


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise if a declared column is missing or has the wrong type. Order, case and extra columns are ignored."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(SCHEMAS[table])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")
