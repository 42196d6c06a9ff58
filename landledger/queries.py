"""Query registry. Each query takes a SparkSession and a data directory and returns a DataFrame."""

from landledger.analysis import ensembles, land, scenarios, trends
from landledger.analysis import emissions as emission_analysis
from landledger.audits import areas, files, labels, reconciliation, revisions, totals
from landledger.jobs import chart_files, embed, feeds, reports, run_sites
from landledger.models import clusters, emulator, plausibility, rules, water_risk
from landledger.plans import (
    area,
    emission_detail,
    emission_totals,
    management,
    money,
    production,
    transition,
    water,
)
from landledger.sources import catalog, published, scans
from landledger.streaming import arrivals, board
from landledger.streaming import emissions as emission_streams
from landledger.streaming import water as water_streams

QUERIES = {
    query.__name__: query
    for query in (
        embed.embed_report_data,
        embed.route_by_keyword,
        run_sites.publish_run_sites,
        chart_files.write_chart_files,
        feeds.load_feed_tables,
        reports.build_report_data,
        reports.production_report_job,
        reports.money_report_job,
        reports.area_report_job,
        reports.transition_report_job,
        reports.ghg_report_job,
        reports.water_report_job,
        catalog.file_catalog,
        catalog.catalog_select,
        published.unpivot_published_reports,
        scans.scan_yearly_csv,
        scans.scan_matrix,
        scans.scan_multiheader,
        area.fact_area_margins,
        area.fact_area_land_use,
        area.fact_area_irrigation,
        area.area_by_land_use,
        area.area_by_irrigation,
        area.margin_transform_hook,
        emission_detail.fact_ghg_classified,
        emission_detail.fact_ghg,
        emission_detail.ghg_by_land_class,
        emission_detail.ghg_by_irrigation,
        emission_detail.ghg_by_gas,
        emission_detail.ghg_by_source,
        emission_detail.ghg_first_vs_last_year,
        emission_detail.ghg_last_year_nested,
        emission_detail.ghg_non_agricultural,
        emission_detail.abatement_by_management,
        emission_detail.abatement_by_land_class,
        emission_detail.abatement_by_irrigation,
        emission_totals.fact_ghg_totals,
        emission_totals.ghg_net_and_cumulative,
        emission_totals.ghg_by_sector,
        management.fact_area_management,
        management.area_by_management,
        management.managed_area_by_land_use,
        money.fact_money,
        money.revenue_breakdowns,
        money.cost_breakdowns,
        money.revenue_cost_profit,
        production.fact_quantity,
        production.production_by_commodity,
        production.sink_wide_csv,
        transition.fact_transition,
        transition.transition_area,
        transition.transition_share,
        transition.matrix_to_xy,
        water.fact_water,
        water.water_share_of_limit,
        water.water_volume,
        water.pivot_strict_conflicts,
        areas.area_continuity_audit,
        areas.area_totals_cross_check,
        files.broken_file_quarantine,
        files.run_completeness_audit,
        files.tile_coverage_audit,
        files.year_bounds,
        files.header_drift_audit,
        labels.unknown_label_audit,
        labels.split_label,
        reconciliation.report_reconciliation,
        revisions.export_revisions,
        totals.matrix_margin_audit,
        totals.ghg_stated_vs_detail,
        totals.water_share_audit,
        emission_analysis.annual_carbon_budget,
        emission_analysis.top_emission_sources,
        emission_analysis.emission_change_drivers,
        ensembles.ensemble_emission_cube,
        ensembles.ensemble_emission_bands,
        ensembles.ensemble_land_agreement,
        ensembles.setting_sensitivity,
        ensembles.cell_value_quantiles,
        ensembles.conversion_run_counts,
        land.land_gains_and_losses,
        land.land_change_components,
        land.transition_chain,
        land.land_use_projection,
        land.management_adoption,
        land.land_use_intensity,
        scenarios.scenario_scorecard,
        scenarios.scenario_vs_baseline,
        scenarios.abatement_cost_vs_baseline,
        scenarios.profit_emission_frontier,
        scenarios.run_lineage,
        trends.commodity_trends,
        trends.implied_prices,
        trends.water_breach_spells,
        clusters.scenario_clusters,
        emulator.emission_emulator,
        plausibility.implausible_run_detection,
        rules.scenario_rule_discovery,
        water_risk.water_breach_classifier,
        arrivals.stream_year_ready,
        arrivals.stream_export_sessions,
        emission_streams.stream_ghg_net,
        water_streams.stream_file_ingest,
        water_streams.stream_water_alerts,
        board.stream_run_board,
    )
}
