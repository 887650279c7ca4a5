"""Registry of all jobs, exposed through ``from tallyhouse import jobs`` and the CLI."""

from tallyhouse.plans.analytics.areas import (
    case_death_lag,
    case_fatality,
    geography_rollup,
)
from tallyhouse.plans.analytics.concentration import case_concentration
from tallyhouse.plans.analytics.rates import (
    allocate_unassigned,
    county_rates,
    mortality_burden,
    size_band_incidence,
    surge_episodes,
    weekly_hotspots,
)
from tallyhouse.plans.analytics.reporting import (
    backlog_spikes,
    downward_revisions,
    spread_backlogs,
    weekday_pattern,
)
from tallyhouse.plans.analytics.sketches import (
    approx_active_counties,
    approx_heavy_senders,
    approx_incidence_quantiles,
)
from tallyhouse.plans.analytics.trends import (
    county_milestones,
    reproduction_number,
    rolling_average,
    running_totals,
    weekly_growth,
)
from tallyhouse.plans.load.attach import attach_warehouse, open_warehouse
from tallyhouse.plans.load.facts import geography_dimension
from tallyhouse.plans.load.refresh import (
    fact_view,
    feeds_to_facts,
    files_to_warehouse,
    refresh_from_staging,
    refresh_resume,
    refresh_warehouse,
)
from tallyhouse.plans.load.schema import create_tables
from tallyhouse.plans.load.strict import (
    load_error_history,
    report_load_errors,
    strict_load_errors,
)
from tallyhouse.plans.load.tables import (
    build_bridge,
    build_census,
    build_counties,
    build_divisions,
    build_measures,
    build_regions,
    build_states,
    enrich_census,
    revalidate_children,
)
from tallyhouse.plans.maintain.daily import (
    backfill_month,
    fact_revision_history,
    incremental_fact_upsert,
)
from tallyhouse.plans.maintain.exports import (
    export_wide_totals,
    publish_fact_folders,
    publish_suppressed_counts,
)
from tallyhouse.plans.maintain.merges import merge_county_edition, merge_feed_release
from tallyhouse.plans.maintain.updates import publish_fact_changes, update_facts
from tallyhouse.plans.models.clusters import cluster_county_curves
from tallyhouse.plans.models.death_lag import death_lag_regression
from tallyhouse.plans.models.forecasts import forecast_weekly_cases, predict_surges
from tallyhouse.plans.models.imputation import impute_missing_days
from tallyhouse.plans.models.nowcast import nowcast_late_reports
from tallyhouse.plans.models.peers import peer_counties
from tallyhouse.plans.models.waves import fit_epidemic_waves
from tallyhouse.plans.prepare.collecting import collect_named_sources
from tallyhouse.plans.prepare.feeds import prepare_daily, prepare_measures
from tallyhouse.plans.prepare.geography import (
    build_lookups,
    prepare_counties,
    prepare_hierarchy,
    prepare_population,
)
from tallyhouse.plans.quality.constraints import (
    check_columns,
    check_foreign_keys,
    check_primary_keys,
)
from tallyhouse.plans.quality.deliveries import landing_audit, unplaced_states
from tallyhouse.plans.quality.feeds import (
    feed_column_audit,
    feed_dropped_rows,
    feed_reconciliation,
    monotone_totals,
    recover_county_codes,
)
from tallyhouse.plans.quality.records import (
    county_coverage,
    load_reconciliation,
    reporting_delay,
    reporting_gaps,
    unmatched_days,
)
from tallyhouse.plans.quality.releases import first_reported_daily, release_revisions
from tallyhouse.plans.scans.landed import (
    scan_population_csv,
    scan_wide_series,
    scan_workbooks,
)
from tallyhouse.plans.scans.staged import (
    quarantine_rejects,
    scan_audit,
    scan_staged_daily,
    scan_staged_dimensions,
)
from tallyhouse.streaming.files import stream_landed_feeds, stream_staged_ingest
from tallyhouse.streaming.records import (
    stream_align_measures,
    stream_arrival_windows,
    stream_load_measures,
    stream_state_totals,
)

__all__ = [
    "allocate_unassigned",
    "approx_active_counties",
    "approx_heavy_senders",
    "approx_incidence_quantiles",
    "attach_warehouse",
    "backfill_month",
    "backlog_spikes",
    "build_bridge",
    "build_census",
    "build_counties",
    "build_divisions",
    "build_lookups",
    "build_measures",
    "build_regions",
    "build_states",
    "case_concentration",
    "case_death_lag",
    "case_fatality",
    "check_columns",
    "check_foreign_keys",
    "check_primary_keys",
    "cluster_county_curves",
    "collect_named_sources",
    "county_coverage",
    "county_milestones",
    "county_rates",
    "create_tables",
    "death_lag_regression",
    "downward_revisions",
    "enrich_census",
    "export_wide_totals",
    "fact_revision_history",
    "fact_view",
    "feed_column_audit",
    "feed_dropped_rows",
    "feed_reconciliation",
    "feeds_to_facts",
    "files_to_warehouse",
    "first_reported_daily",
    "fit_epidemic_waves",
    "forecast_weekly_cases",
    "geography_dimension",
    "geography_rollup",
    "impute_missing_days",
    "incremental_fact_upsert",
    "landing_audit",
    "load_error_history",
    "load_reconciliation",
    "merge_county_edition",
    "merge_feed_release",
    "monotone_totals",
    "mortality_burden",
    "nowcast_late_reports",
    "open_warehouse",
    "peer_counties",
    "predict_surges",
    "prepare_counties",
    "prepare_daily",
    "prepare_hierarchy",
    "prepare_measures",
    "prepare_population",
    "publish_fact_changes",
    "publish_fact_folders",
    "publish_suppressed_counts",
    "quarantine_rejects",
    "recover_county_codes",
    "refresh_from_staging",
    "refresh_resume",
    "refresh_warehouse",
    "release_revisions",
    "report_load_errors",
    "reporting_delay",
    "reporting_gaps",
    "reproduction_number",
    "revalidate_children",
    "rolling_average",
    "running_totals",
    "scan_audit",
    "scan_population_csv",
    "scan_staged_daily",
    "scan_staged_dimensions",
    "scan_wide_series",
    "scan_workbooks",
    "size_band_incidence",
    "spread_backlogs",
    "stream_align_measures",
    "stream_arrival_windows",
    "stream_landed_feeds",
    "stream_load_measures",
    "stream_staged_ingest",
    "stream_state_totals",
    "strict_load_errors",
    "surge_episodes",
    "unmatched_days",
    "unplaced_states",
    "update_facts",
    "weekday_pattern",
    "weekly_growth",
    "weekly_hotspots",
]
