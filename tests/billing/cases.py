"""Map each billing job that has an exact result to its reference SQL."""

from loadstone.billing.accounts import expected as accounts_sql
from loadstone.billing.accounts import jobs as accounts
from loadstone.billing.audits import expected as audits_sql
from loadstone.billing.audits import jobs as audits
from loadstone.billing.changes import expected as changes_sql
from loadstone.billing.changes import jobs as changes
from loadstone.billing.extracts import expected as extracts_sql
from loadstone.billing.extracts import jobs as extracts
from loadstone.billing.merges import expected as merges_sql
from loadstone.billing.merges import jobs as merges
from loadstone.billing.mirrors import expected as mirrors_sql
from loadstone.billing.mirrors import jobs as mirrors
from loadstone.billing.reports import expected as reports_sql
from loadstone.billing.reports import jobs as reports
from loadstone.billing.rules import expected as rules_sql
from loadstone.billing.rules import jobs as rules
from loadstone.billing.streams import expected as streams_sql
from loadstone.billing.streams import jobs as streams
from loadstone.billing.transfers import expected as transfers_sql
from loadstone.billing.transfers import jobs as transfers
from loadstone.billing.warehouse import expected as warehouse_sql
from loadstone.billing.warehouse import jobs as warehouse
from loadstone.billing.warehouse import recurring

EXACT_RESULTS = {
    extracts.stage_all_tables: extracts_sql.STAGED_RECORD_TEXTS,
    extracts.stage_devices_daily: extracts_sql.STAGED_DEVICES,
    extracts.stage_device_history: extracts_sql.DEVICE_HISTORY,
    extracts.stage_revised_devices: extracts_sql.REVISED_DEVICE_HISTORY,
    extracts.quarantine_damaged_records: extracts_sql.QUARANTINE,
    extracts.audit_landed_files: extracts_sql.LANDED_FILES,
    extracts.find_resent_records: extracts_sql.RESENT_RECORDS,
    extracts.number_landed_lines: extracts_sql.LANDED_LINES,
    extracts.stage_orders: extracts_sql.ORDER_SERVICES,
    extracts.daily_device_load: extracts_sql.MIRROR_AFTER_DAILY_LOAD,
    extracts.read_account_extracts: extracts_sql.ACCOUNT_RECORDS,
    extracts.read_order_feed: extracts_sql.ORDER_RECORDS,
    mirrors.refresh_device_mirror: mirrors_sql.REFRESHED_MIRROR,
    mirrors.load_empty_mirror: mirrors_sql.FIRST_LOADED_MIRROR,
    mirrors.copy_refreshed_batch: mirrors_sql.DEVICE_BATCH,
    mirrors.restart_stopped_refresh: mirrors_sql.MIRROR_AND_COPY,
    mirrors.replay_missed_loads: mirrors_sql.REPLAYED_MIRROR,
    mirrors.refresh_with_newer_changes: mirrors_sql.MIRROR_WITH_NEWER_CHANGES,
    mirrors.apply_changes_and_deletes: mirrors_sql.MIRROR_AFTER_DELETES,
    mirrors.mirror_user_events: mirrors_sql.EVENT_MIRROR,
    mirrors.undo_earlier_refresh: mirrors_sql.MIRROR_WITHOUT_FIRST_REFRESH,
    recurring.load_new_changes: warehouse_sql.INCREMENTALLY_LOADED_CHANGES,
    recurring.maintain_contract_dimension: warehouse_sql.CONTRACT_VERSIONS,
    warehouse.issue_account_keys: warehouse_sql.ACCOUNT_KEYS,
    warehouse.summarise_accounts: warehouse_sql.ACCOUNT_SUMMARY,
    warehouse.status_activity: warehouse_sql.STATUS_ACTIVITY,
    warehouse.build_revenue_mart: warehouse_sql.REVENUE_MART,
    warehouse.load_device_facts: warehouse_sql.DEVICE_FACTS,
    warehouse.channel_activity: warehouse_sql.CHANNEL_ACTIVITY,
    warehouse.cleanse_changes: warehouse_sql.CLEANSED_CHANGES,
    warehouse.device_sightings: warehouse_sql.DEVICE_OBSERVATIONS,
    warehouse.summarise_changes_three_ways: warehouse_sql.CHANGE_SUMMARIES,
    transfers.copy_between_stores: transfers_sql.COPY_METRICS,
    transfers.exchange_fixed_width_notices: transfers_sql.DELETE_NOTICES,
    transfers.read_month_of_changes: transfers_sql.FEBRUARY_CHANGES,
    transfers.read_accounts_from_orc: transfers_sql.ACCOUNTS_WITH_DECLARED_SCHEMA,
    transfers.read_catalog_two_ways: transfers_sql.CHANGES_PER_SOURCE,
    transfers.export_accounts_as_csv: transfers_sql.EXPORTED_ACCOUNTS,
    transfers.export_contracts_in_each_format: transfers_sql.CONTRACTS_PER_FORMAT,
    transfers.catalog_notices_by_load: transfers_sql.STAMPED_NOTICES,
    transfers.read_mirror_around_a_delete: transfers_sql.STATUS_COUNTS_BEFORE_AND_AFTER_DELETE,
    transfers.compare_save_modes: transfers_sql.SAVE_MODE_OUTCOMES,
    merges.drop_repeated_devices: merges_sql.DEDUPLICATED_MIRROR,
    merges.upsert_contract_summaries: merges_sql.CONTRACT_SUMMARIES,
    merges.accumulate_user_totals: merges_sql.USER_TOTALS,
    merges.report_ambiguous_devices: merges_sql.AMBIGUOUS_DEVICES,
    merges.delete_noticed_devices: merges_sql.MIRROR_WITHOUT_DELETED_DEVICES,
    merges.purge_retired_ports: merges_sql.MIRROR_WITHOUT_RETIRED_PORTS,
    merges.reissue_port_blocks: merges_sql.REISSUED_PORT_BLOCKS,
    merges.roll_back_last_run: merges_sql.ROLLED_BACK_CHANGES,
    changes.latest_device_changes: changes_sql.LATEST_DEVICE_CHANGES,
    changes.number_all_changes: changes_sql.NUMBERED_CHANGES,
    changes.number_changed_devices: changes_sql.NUMBERED_DEVICES,
    changes.flag_device_changes: changes_sql.DEVICE_FLAGS,
    changes.reconcile_with_mirror: changes_sql.MISMATCHED_DEVICES,
    changes.maintain_status_history: changes_sql.STATUS_HISTORY,
    changes.device_state_at_delete: changes_sql.STATES_AT_DELETE,
    audits.late_changes_per_load: audits_sql.LATE_CHANGES,
    audits.trace_rows_to_runs: audits_sql.RUNS_PER_TABLE,
    audits.profile_changes: audits_sql.CHANGE_PROFILE,
    audits.find_dangling_keys: audits_sql.DANGLING_KEYS,
    reports.operator_shutoffs: reports_sql.OPERATOR_DEACTIVATIONS,
    reports.valuable_accounts_with_churn: reports_sql.VALUABLE_ACCOUNTS_WITH_CHURN,
    reports.enriched_changes: reports_sql.ENRICHED_CHANGES,
    reports.accounts_and_contracts: reports_sql.ACCOUNTS_AND_CONTRACTS,
    reports.changed_undeleted_devices: reports_sql.CHANGED_UNDELETED_DEVICES,
    reports.port_range_usage: reports_sql.PORT_RANGE_USAGE,
    reports.prices_at_signing: reports_sql.PRICES_AT_SIGNING,
    reports.port_clashes: reports_sql.PORT_CONFLICTS,
    reports.state_set_comparison: reports_sql.STATE_SET_COMPARISON,
    reports.busiest_devices: reports_sql.MOST_CHANGED_DEVICES,
    reports.newest_devices_per_contract: reports_sql.NEWEST_DEVICES_PER_CONTRACT,
    reports.contract_change_statistics: reports_sql.CONTRACT_CHANGE_STATISTICS,
    reports.contract_cube: reports_sql.CONTRACT_CUBE,
    reports.activations_by_month: reports_sql.ACTIVATIONS_BY_MONTH,
    reports.contract_size_ranks: reports_sql.CONTRACT_SIZE_RANKS,
    reports.status_transitions: reports_sql.STATUS_TRANSITIONS,
    reports.activation_trends: reports_sql.ACTIVATION_TRENDS,
    reports.standardised_accounts: reports_sql.STANDARDISED_ACCOUNTS,
    reports.monthly_charges: reports_sql.MONTHLY_CHARGES,
    reports.contract_addons: reports_sql.CONTRACT_ADDONS,
    reports.order_parameters: reports_sql.ORDER_PARAMETERS,
    reports.changes_in_mirror_shape: reports_sql.CHANGES_IN_MIRROR_SCHEMA,
    reports.last_change_per_device: reports_sql.LAST_CHANGE_PER_DEVICE,
    reports.sequence_high_marks: reports_sql.SEQUENCE_HIGH_WATERMARKS,
    reports.changes_with_last_change: reports_sql.CHANGES_WITH_LAST_CHANGE,
    reports.tied_last_changes: reports_sql.TIED_LAST_CHANGES,
    reports.mirror_row_ages: reports_sql.MIRROR_ROW_AGES,
    reports.effective_change_times: reports_sql.EFFECTIVE_CHANGE_TIMES,
    rules.validate_sim_serials: rules_sql.SERIAL_VALIDATION_RESULTS,
    rules.contract_service_spells: rules_sql.SERVICE_SPELLS,
    rules.service_days_per_year: rules_sql.SERVICE_YEARS,
    streams.stage_extracts_on_arrival: streams_sql.STREAMED_DEVICE_RECORDS,
    streams.follow_device_states: streams_sql.DEVICE_STATES,
    streams.drop_resent_changes: streams_sql.DISTINCT_CHANGES,
    streams.count_changes_hourly: streams_sql.HOURLY_COUNTS,
    accounts.top_accounts: accounts_sql.TOP_ACCOUNTS,
    accounts.roll_up_accounts: accounts_sql.SUBTREE_TOTALS,
    accounts.link_contracts_by_sim: accounts_sql.SIM_GROUPS,
}
