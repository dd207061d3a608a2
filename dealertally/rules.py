"""Commission system codes and their mapping to reports. In patterns, ``*`` is a wildcard."""

from __future__ import annotations

from dealertally.operators.buckets import Bucket

PARTNER_PREFIX = "IP_"

# Event types.
CONNECTION = "ET_CONN_UPFR"
CLAWBACK = "ET_CONN_UPFR_BACK"
BILL = "ET_BILL_INVO"
TRUE_UP = "ET_TRUEUP"
TOPUP = "ET_PAYG_NONITU"
ITU_SHIPMENT = "ET_PAYG_ITU_SHIPMENT"
NONITU_SHIPMENT = "ET_PAYG_NONITU_SHIPMENT"
PREPAID_EVENTS = [TOPUP, ITU_SHIPMENT, NONITU_SHIPMENT]
COMMISSIONABLE_EVENTS = [CONNECTION, BILL, TRUE_UP, *PREPAID_EVENTS]

# Data sources whose sales are paid for outside the commission run.
LEGACY_SOURCE = "Legacy"
SOURCES_PAID_ELSEWHERE = [LEGACY_SOURCE, "Business Paid"]

# Credits that only track a count or a top-up and are never paid, identified by description or by type.
VOLUME_COUNT = "VOLUME CNT"
UNREPORTED_CREDIT_TYPES = [
    "CT_PAYG_ITU",
    "CT_PAYG_ITU_EXTRA",
    "CT_PAYG_NONITU_TOPUP1_AMOUNT",
]

# Credit types that are ignored when checking whether a sale has been credited.
TRACKING_CREDIT_TYPES = [
    "CT_PAYG_ITU",
    "CT_PAYG_NONITU_TOPUP_AMOUNT",
    "CT_PAYG_NONITU_TOPUP1_AMOUNT",
    "CT_PAYG_NONITU_TOPUP2_AMOUNT",
]

# Credit types that are dated as an adjustment, not as a connection.
ADJUSTMENT_TYPES = [
    "CT_ADVANCE_ADJ",
    "CT_ADVANCE_BACK_ADJ",
    "CT_MANUAL_ADJ",
    "CT_MANUAL_ADJ_MBB",
    "CT_MANUAL_ADJ_HBB",
    "CT_MANUAL_PAYMENT",
    "CT_VOLUME_ADJ",
    "CT_VOLUME_ADJ_BP",
    "CT_VOLUME_ADJ_BP_MBB",
    "CT_VOLUME_ADJ_BP_HBB",
]

# Credit types for device contracts: voice (CV), mobile (CM) and home (CH) broadband, new (A) or upgrade (U).
SUBSIDY_TYPES = (
    "CT_CVHA_SUBSIDY",
    "CT_CVHA_SUBSIDY_BACK",
    "CT_CVHU_SUBSIDY",
    "CT_CVHU_SUBSIDY_BACK",
    "CT_CMHA_SUBSIDY",
    "CT_CMHA_SUBSIDY_BACK",
    "CT_CMHA_PARTIAL_SUBSIDY_BACK",
    "CT_CMHU_SUBSIDY",
    "CT_CMHU_SUBSIDY_BACK",
    "CT_CMHU_PARTIAL_SUBSIDY_BACK",
    "CT_CHHA_SUBSIDY",
    "CT_CHHA_SUBSIDY_BACK",
    "CT_CHHA_PARTIAL_SUBSIDY_BACK",
    "CT_CHHU_SUBSIDY",
    "CT_CHHU_SUBSIDY_BACK",
    "CT_CHHU_PARTIAL_SUBSIDY_BACK",
)
ADDON_SUBSIDY_TYPES = (
    "CT_CVHA_ADDON_SUBSIDY",
    "CT_CVHA_ADDON_SUBSIDY_BACK",
    "CT_CVHU_ADDON_SUBSIDY",
    "CT_CVHU_ADDON_SUBSIDY_BACK",
    "CT_CMHA_ADDON_SUBSIDY",
    "CT_CMHA_ADDON_SUBSIDY_BACK",
    "CT_CMHA_PARTIAL_ADDON_SUBSIDY_BACK",
    "CT_CMHU_ADDON_SUBSIDY",
    "CT_CMHU_ADDON_SUBSIDY_BACK",
    "CT_CMHU_PARTIAL_ADDON_SUBSIDY_BACK",
    "CT_CHHA_ADDON_SUBSIDY",
    "CT_CHHA_ADDON_SUBSIDY_BACK",
    "CT_CHHA_PARTIAL_ADDON_SUBSIDY_BACK",
    "CT_CHHU_ADDON_SUBSIDY",
    "CT_CHHU_ADDON_SUBSIDY_BACK",
    "CT_CHHU_PARTIAL_ADDON_SUBSIDY_BACK",
)
ADDON_MRC_SHARE_TYPES = (
    "CT_CVHA_ADDON_MRCSHARE",
    "CT_CVHA_ADDON_MRCSHARE_BACK",
    "CT_CVHU_ADDON_MRCSHARE",
    "CT_CVHU_ADDON_MRCSHARE_BACK",
    "CT_CMHA_ADDON_MRCSHARE",
    "CT_CMHA_ADDON_MRCSHARE_BACK",
    "CT_CMHA_PARTIAL_ADDON_MRCSHARE_BACK",
    "CT_CMHU_ADDON_MRCSHARE",
    "CT_CMHU_ADDON_MRCSHARE_BACK",
    "CT_CMHU_PARTIAL_ADDON_MRCSHARE_BACK",
    "CT_CHHA_ADDON_MRCSHARE",
    "CT_CHHA_ADDON_MRCSHARE_BACK",
    "CT_CHHA_PARTIAL_ADDON_MRCSHARE_BACK",
    "CT_CHHU_ADDON_MRCSHARE",
    "CT_CHHU_ADDON_MRCSHARE_BACK",
    "CT_CHHU_PARTIAL_ADDON_MRCSHARE_BACK",
)

# Credit type patterns shared by several reports.
ADDON = ("CT*ADDON*",)
TARIFF = ("CT*TARIFF*", "CT*RECURRING*", "CT*MONTHLY_RENEWAL*")
MRC_SHARE = ("CT*MRCSHARE*",)
DEVICE = ("CT*DEVICE*", "CT*HANDSET*")
PROMOTION = (*DEVICE, "CT_OMRC_RENEWAL_CONNECTION", "CT_OMRC_RENEWAL_CONNECTION_BACK")
SIM_REFUND = ("CT*USIM*",)
ADVANCE = ("CT_ADVANCE_ADJ", "CT_ADVANCE_BACK_ADJ")
VOLUME = ("CT_VOLUME_ADJ*",)
MANUAL = ("CT_MANUAL*", "CT_VOLUME_ADJ_BP*")
FIRST_TOPUP = ("CT_PAYG_NONITU_TOPUP1",)
REVENUE_SHARE = ("CT_PAYG_NONITU_REVSHARE",)
REBATE = ("CT_PAYG_ITU_REBATE", "CT_PAYG_ITU_ENHANCED_REBATE", "CT_PAYG_NONITU_REBATE")

STATEMENT_BUCKETS = {
    "tariff_bonus": Bucket(TARIFF, unless=ADDON),
    "promotion_bonus": Bucket(PROMOTION),
    "mrcshare_bonus": Bucket(MRC_SHARE, unless=ADDON),
    "mrcsubsidy_bonus": Bucket(SUBSIDY_TYPES),
    "addon_bonus": Bucket(ADDON, unless=ADDON_MRC_SHARE_TYPES + ADDON_SUBSIDY_TYPES),
    "addon_mrcshare_bonus": Bucket(ADDON_MRC_SHARE_TYPES),
    "addon_subsidy_bonus": Bucket(ADDON_SUBSIDY_TYPES),
    "advance_bonus": Bucket(ADVANCE),
    "usim_bonus": Bucket(SIM_REFUND),
    "misc_bonus": Bucket(MANUAL),
    "volume_bonus": Bucket(VOLUME),
    "tactical_bonus": Bucket(("CT_CMHA_TACTICAL",)),
    "topup_bonus": Bucket(FIRST_TOPUP),
    "revshare_bonus": Bucket(REVENUE_SHARE),
    "rebate_bonus": Bucket(REBATE),
}

SUMMARY_BUCKETS = {
    "tariff": Bucket((*TARIFF, *MRC_SHARE, "CT*SUBSIDY*"), unless=ADDON),
    "promotion": Bucket(PROMOTION),
    "addon": Bucket(ADDON),
    "usim": Bucket(SIM_REFUND),
    "advance": Bucket(ADVANCE),
    "volume": Bucket(VOLUME),
    "manual": Bucket(MANUAL),
    "topup": Bucket(FIRST_TOPUP),
    "revshare": Bucket(REVENUE_SHARE),
    "rebate": Bucket(REBATE),
}

CONTRACT_BUCKETS = {
    "tariff_mrc": Bucket(TARIFF + MRC_SHARE, unless=ADDON),
    "addon_mrc": Bucket(ADDON, unless=ADDON_SUBSIDY_TYPES),
    "tariff_subsidy": Bucket(SUBSIDY_TYPES),
    "addon_subsidy": Bucket(ADDON_SUBSIDY_TYPES),
    "promo_subsidy": Bucket(DEVICE),
}

# Event and credit type templates for a sub-brand; {brand} comes from Settings.sub_brand.
SUB_BRAND_CONNECTION = "ET_{brand}_CONN"
SUB_BRAND_CLAWBACK = "ET_{brand}_DISC"
SUB_BRAND_STATEMENT_TYPES = {
    "tariff_bonus": (
        "CT_{brand}_PAYMENTACTIVATION",
        "CT_{brand}_DATA_PAYMENTACTIVATION",
        "CT_{brand}_PAYMENTACTIVATION_BACK",
    ),
    "promotion_bonus": (
        "CT_{brand}_PAYMENTFIRSTRENEWAL",
        "CT_{brand}_DATA_PAYMENTFIRSTRENEWAL",
        "CT_{brand}_FIRSTRENEWAL_BACK",
    ),
    "mrcshare_bonus": (
        "CT_{brand}_PAYMENT_SUBRENEWAL",
        "CT_{brand}_DATA_PAYMENT_SUBRENEWAL",
        "CT_{brand}_PAYMENTSUBRENEWAL_BACK",
    ),
    "mrcsubsidy_bonus": ("CT_{brand}_LEGACY_COMMISSION_BACK",),
}

# Incentive rules included in a month's proposed commission.
PROPOSED_INCENTIVES = [
    "IR_MCAL_IP_CMHA_DEVICE",
    "IR_MCAL_IP_CMHU_DEVICE",
    "IR_MCAL_IP_CMHA_RECURRING",
    "IR_MCAL_IP_CMHA_TARIFF",
    "IR_MCAL_IP_CMHU_RECURRING",
    "IR_MCAL_IP_CMHU_TARIFF",
    "IR_MCAL_IP_CMSA_RECURRING",
    "IR_MCAL_IP_CMSA_TARIFF",
    "IR_MCAL_IP_CMSU_RECURRING",
    "IR_MCAL_IP_CMSU_TARIFF",
    "IR_MCAL_IP_CVHA_MRCSHARECOMMISSION",
    "IR_MCAL_IP_CVHA_MRCSUBSIDYCOMMISSION",
    "IR_MCAL_IP_CVHA_ADDON_MRCSHARECOMMISSION",
    "IR_MCAL_IP_CVHA_ADDON_MRCSUBSIDYCOMMISSION",
    "IR_MCAL_IP_CVHU_MRCSHARECOMMISSION",
    "IR_MCAL_IP_CVHU_MRCSUBSIDYCOMMISSION",
    "IR_MCAL_IP_CVHU_ADDON_MRCSHARECOMMISSION",
    "IR_MCAL_IP_CVHU_ADDON_MRCSUBSIDYCOMMISSION",
    "IR_MCAL_IP_CMHA_MRCSHARECOMMISSION",
    "IR_MCAL_IP_CMHA_MRCSUBSIDYCOMMISSION",
    "IR_MCAL_IP_CMHA_ADDON_MRCSHARECOMMISSION",
    "IR_MCAL_IP_CMHA_ADDON_MRCSUBSIDYCOMMISSION",
    "IR_MCAL_IP_CMHU_MRCSHARECOMMISSION",
    "IR_MCAL_IP_CMHU_MRCSUBSIDYCOMMISSION",
    "IR_MCAL_IP_CMHU_ADDON_MRCSHARECOMMISSION",
    "IR_MCAL_IP_CMHU_ADDON_MRCSUBSIDYCOMMISSION",
    "IR_MCAL_IP_CHHA_MRCSHARECOMMISSION",
    "IR_MCAL_IP_CHHA_MRCSUBSIDYCOMMISSION",
    "IR_MCAL_IP_CHHA_ADDON_MRCSHARECOMMISSION",
    "IR_MCAL_IP_CHHA_ADDON_MRCSUBSIDYCOMMISSION",
    "IR_MCAL_IP_CHHU_MRCSHARECOMMISSION",
    "IR_MCAL_IP_CHHU_MRCSUBSIDYCOMMISSION",
    "IR_MCAL_IP_CHHU_ADDON_MRCSHARECOMMISSION",
    "IR_MCAL_IP_CHHU_ADDON_MRCSUBSIDYCOMMISSION",
    "IR_MCAL_IP_CVHA_HANDSETBONUS",
    "IR_MCAL_IP_CVHU_HANDSETBONUS",
    "IR_MCAL_IP_CMHA_DEVICEBONUS",
    "IR_MCAL_IP_CMHU_DEVICEBONUS",
    "IR_MCAL_IP_CHHA_DEVICEBONUS",
    "IR_MCAL_IP_CHHU_DEVICEBONUS",
    "IR_MCAL_IP_CVHA_USIM",
    "IR_MCAL_IP_CVSA",
    "IR_MCAL_IP_CVSA_ADDON",
    "IR_MCAL_IP_CVSU",
    "IR_MCAL_IP_CVSU_ADDON",
    "IR_MCAL_IP_MANUAL_ADJUSTMENT",
    "IR_MCAL_IP_MANUAL_ADJUSTMENT_MBB",
    "IR_MCAL_IP_MANUAL_ADJUSTMENT_HBB",
    "IR_MCAL_IP_VOLUME_ADJUSTMENT_BP",
    "IR_MCAL_IP_VOLUME_ADJUSTMENT_BP_MBB",
    "IR_MCAL_IP_VOLUME_ADJUSTMENT_BP_HBB",
    "IR_MCAL_IP_ADVANCE_ADJUSTMENT",
    "IR_MCAL_IP_PAYG_ITU_TOTALREBATE",
    "IR_MCAL_IP_PAYG_NONITU_REBATE",
    "IR_MCAL_IP_PAYG_NONITU_REVSHARE",
    "IR_MCAL_IP_PAYG_NONITU_TOPUP1",
]

# A deposit belongs to a prepaid scheme if both its earning code and its name are listed for that scheme.
DEPOSIT_NAME_PREFIX = "DR_MCAL_IP_"
ITU_EARNING_CODES = ["EC_IP_PAYG_REBATE", "EC_IP_PAYG_VOLUME"]
ITU_DEPOSITS = [
    "DR_MCAL_IP_PAYG_ITU_TOTAL_REBATE",
    "DR_MCAL_IP_PAYG_ITU_VOLUME_BONUS_CLAWBACK",
    "DR_MCAL_IP_PAYG_ITU_VOLUME_BONUS_CLAWBACK_ANN_TRUEUP",
]
NONITU_EARNING_CODES = [
    "EC_IP_PAYG_REBATE",
    "EC_IP_PAYG_VOLUME",
    "EC_PAYG_1ST_TOPUP",
    "EC_PAYG_REVSHARE",
]
NONITU_DEPOSITS = [
    "DR_MCAL_IP_PAYG_NONITU_REBATE",
    "DR_MCAL_IP_PAYG_NONITU_REVSHARE",
    "DR_MCAL_IP_PAYG_NONITU_TOPUP1",
    "DR_MCAL_IP_PAYG_NONITU_VOLUME_BONUS_CLAWBACK",
    "DR_MCAL_IP_PAYG_NONITU_VOLUME_BONUS_CLAWBACK_ANN_TRUEUP",
]
