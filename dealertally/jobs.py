"""Registry of batch jobs by name. Each takes ``(spark, source_dir, settings)`` and returns a DataFrame."""

from dealertally.analytics.earnings import (
    commission_rollup,
    partner_league,
    period_hierarchy_rollup,
)
from dealertally.analytics.quantiles import approx_credit_quantiles
from dealertally.analytics.sims import approx_active_sims, topup_retention
from dealertally.approvals.mails import approval_inbox_read, clean_email_bodies
from dealertally.approvals.subjects import approval_subjects
from dealertally.approvals.turnaround import approval_turnaround
from dealertally.audits.credits import (
    clawback_matching,
    dropped_credit_audit,
    late_credits,
    repeated_credit_audit,
    unpaid_transactions,
)
from dealertally.audits.identities import (
    repeated_device_claims,
    subscriber_identity_groups,
)
from dealertally.audits.loads import load_changes
from dealertally.audits.mappings import mapping_change_impact
from dealertally.audits.partners import participant_changes
from dealertally.audits.pricing import price_variance_audit, pricebook_overlaps_gaps
from dealertally.audits.reconciliation import (
    deposit_credit_reconciliation,
    deposit_vat_as_of,
    invoice_payment_reconciliation,
)
from dealertally.audits.validation import source_validation
from dealertally.control.working_days import next_working_time
from dealertally.dashboards.publish import (
    bi_commission_deviation,
    bi_contracts,
    bi_dealer_summary,
    bi_dimensions,
    bi_exceptions,
    bi_invoice_lines,
    bi_payg_commission,
    bi_rebate_pricing,
    bi_topup_cohort,
    bi_year_to_date,
)
from dealertally.dimensions.classifiers import classifier_lookups
from dealertally.dimensions.labels import period_calendar
from dealertally.dimensions.mapping import fill_mapping_history, lob_mapping
from dealertally.dimensions.partners import latest_participants
from dealertally.invoicing.balances import partner_balances
from dealertally.invoicing.documents import invoice_documents
from dealertally.invoicing.lines import invoice_lines_midmonthly, invoice_lines_monthly
from dealertally.invoicing.manifest import (
    approved_invoice_manifest,
    issue_monthly_invoices,
)
from dealertally.invoicing.totals import invoice_sections, invoice_totals
from dealertally.models.clawback_risk import clawback_risk_model
from dealertally.models.forecast import commission_forecast
from dealertally.models.segments import partner_segments
from dealertally.payments.files import ap_payment_file
from dealertally.payments.lines import ap_payment_lines
from dealertally.payments.outbound import finance_feed, outbound_credits
from dealertally.plans.file_numbers import file_numbers
from dealertally.plans.finance_run import approved_finance_run
from dealertally.plans.invoice_close import invoice_close_run
from dealertally.plans.invoice_issue import invoice_issue_run
from dealertally.plans.midmonthly_close import midmonthly_close_run
from dealertally.plans.monthly_close import monthly_close_run
from dealertally.plans.payment_run import approved_payment_run, inbox_payment_run
from dealertally.plans.refresh import refresh_reports
from dealertally.plans.supplementary_run import supplementary_payment_run
from dealertally.reports.commission import (
    commission_summary_payg,
    commission_summary_paym,
    volume_bonus_rows,
)
from dealertally.reports.details import dealer_details
from dealertally.reports.economics import contract_economics
from dealertally.reports.exceptions import commission_exceptions, exception_candidates
from dealertally.reports.extracts import dealer_extract_payg, dealer_extract_paym
from dealertally.reports.incentives import incentive_trend, proposed_commission
from dealertally.reports.prepaid import (
    payg_itu_commission,
    payg_nonitu_commission,
    payg_rebates,
    topup_cohort,
)
from dealertally.reports.statement import dealer_statement
from dealertally.reports.summary import dealer_summary
from dealertally.sources.staging import load_sources

JOBS = {
    job.__name__: job
    for job in (
        monthly_close_run,
        midmonthly_close_run,
        refresh_reports,
        approved_payment_run,
        inbox_payment_run,
        approved_finance_run,
        invoice_issue_run,
        invoice_close_run,
        supplementary_payment_run,
        file_numbers,
        load_sources,
        latest_participants,
        period_calendar,
        classifier_lookups,
        lob_mapping,
        fill_mapping_history,
        approval_inbox_read,
        approval_subjects,
        clean_email_bodies,
        next_working_time,
        approval_turnaround,
        dealer_details,
        dealer_statement,
        dealer_summary,
        contract_economics,
        dealer_extract_paym,
        dealer_extract_payg,
        commission_summary_paym,
        commission_summary_payg,
        volume_bonus_rows,
        exception_candidates,
        commission_exceptions,
        payg_itu_commission,
        payg_nonitu_commission,
        payg_rebates,
        topup_cohort,
        incentive_trend,
        proposed_commission,
        invoice_lines_monthly,
        invoice_lines_midmonthly,
        invoice_totals,
        invoice_sections,
        invoice_documents,
        issue_monthly_invoices,
        approved_invoice_manifest,
        partner_balances,
        ap_payment_lines,
        ap_payment_file,
        outbound_credits,
        finance_feed,
        bi_contracts,
        bi_dealer_summary,
        bi_year_to_date,
        bi_exceptions,
        bi_payg_commission,
        bi_rebate_pricing,
        bi_topup_cohort,
        bi_commission_deviation,
        bi_invoice_lines,
        bi_dimensions,
        source_validation,
        load_changes,
        mapping_change_impact,
        dropped_credit_audit,
        repeated_credit_audit,
        late_credits,
        unpaid_transactions,
        clawback_matching,
        repeated_device_claims,
        subscriber_identity_groups,
        participant_changes,
        price_variance_audit,
        pricebook_overlaps_gaps,
        deposit_credit_reconciliation,
        invoice_payment_reconciliation,
        deposit_vat_as_of,
        partner_league,
        commission_rollup,
        period_hierarchy_rollup,
        approx_credit_quantiles,
        topup_retention,
        approx_active_sims,
        clawback_risk_model,
        commission_forecast,
        partner_segments,
    )
}
