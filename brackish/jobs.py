"""Registry of the jobs exposed by the CLI, grouped by topic."""

from brackish.plans.analysis import (
    agreement,
    contrast,
    coverage,
    oxygen_model,
    proximity,
    rejection_model,
    robust,
    seasons,
    sketches,
    stress,
    water_types,
)
from brackish.plans.catalog import extracts, gauges, parameters, portal_sites
from brackish.plans.curation import (
    archive,
    buzzards,
    chesapeake,
    combined,
    nwis,
    refresh,
    revisions,
    ridoh,
    wqp,
    wqp_coded,
)
from brackish.plans.facilities import register, wastewater
from brackish.plans.ingest import (
    faults,
    manifest,
    observations,
    overlaps,
    portal_files,
    tab_files,
    workbook_files,
)
from brackish.plans.quality import (
    cells,
    comments,
    duplicates,
    portal,
    rejections,
    stations,
)
from brackish.plans.report import markers, previews, publish, series, summary, views
from brackish.streaming import jobs as streams

JOBS_BY_TOPIC = {
    "curation": (
        wqp.curate_wqp,
        buzzards.curate_buzzards,
        chesapeake.curate_chesapeake,
        ridoh.curate_ridoh,
        combined.combined_observations,
        archive.merge_observations,
        refresh.refresh_observations,
        revisions.observation_changes,
        archive.export_observations_tsv,
        archive.export_with_receipt,
        chesapeake.chesapeake_visits,
        ridoh.ridoh_daily_means,
        wqp_coded.curate_wqp_filled,
        wqp_coded.fill_results_updown,
        nwis.curate_nwis,
        nwis.incomplete_gauges,
        nwis.gauge_daily_wide,
    ),
    "ingest": (
        portal_files.ingest_wqp_files,
        portal_files.landed_header_audit,
        tab_files.ingest_ragged_tsv,
        tab_files.hand_listed_sites,
        workbook_files.curate_buzzards_workbooks,
        workbook_files.ingest_site_workbooks,
        workbook_files.ridoh_parameter_labels,
        observations.landed_files_to_observations,
        manifest.landing_manifest,
        manifest.landing_changes,
        faults.landed_record_faults,
        overlaps.overlapping_downloads,
    ),
    "catalog": (
        portal_sites.export_site_metadata,
        portal_sites.sites_by_state,
        portal_sites.results_for_sites,
        portal_sites.site_last_seen,
        portal_sites.station_row_numbers,
        gauges.series_by_watershed,
        gauges.available_gauges,
        parameters.parameter_lookup,
        parameters.search_dictionary,
        extracts.station_period_extracts,
        extracts.gauge_period_values,
    ),
    "facilities": (
        wastewater.wastewater_facilities,
        register.facility_weekly_upsert,
        register.facility_changes,
    ),
    "report": (
        summary.station_summary,
        summary.exports_to_station_summary,
        summary.station_catalog,
        markers.station_markers,
        markers.facility_markers,
        markers.marker_clusters,
        markers.greedy_marker_clusters,
        markers.marker_cluster_tree,
        views.marker_zoom_spans,
        series.timeseries_points,
        series.sample_plot_points,
        series.top_station_series,
        series.area_mean_series,
        series.county_station_series,
        series.named_site_series,
        previews.provider_previews,
        previews.facility_preview,
        publish.publish_report_datasets,
    ),
    "quality": (
        rejections.rejected_rows,
        rejections.qc_code_tally,
        rejections.mask_flagged_readings,
        portal.wqp_unit_audit,
        portal.converted_unit_readings,
        portal.characteristic_audit,
        comments.recover_readings_from_comments,
        comments.comment_wordings,
        cells.unreadable_cells,
        cells.lenient_sample_times,
        duplicates.distinct_results,
        stations.station_match_audit,
        stations.coordinate_conflicts,
        stations.shared_station_ids,
        stations.gauge_delivery_audit,
    ),
    "analysis": (
        coverage.provider_coverage,
        coverage.station_deployments,
        seasons.seasonal_climatology,
        seasons.monthly_anomalies,
        seasons.station_trend_models,
        stress.rolling_gauge_means,
        stress.low_oxygen_episodes,
        stress.low_oxygen_low_ph_days,
        stress.surface_bottom_differences,
        proximity.facilities_near_stations,
        proximity.nearest_gauge_readings,
        proximity.colocated_station_groups,
        proximity.hand_site_conditions,
        contrast.facility_water_contrast,
        agreement.provider_agreement,
        robust.approx_station_quantiles,
        robust.clipped_station_means,
        sketches.approx_active_stations,
        sketches.approx_busiest_stations,
        water_types.station_water_types,
        oxygen_model.predict_dissolved_oxygen,
        rejection_model.predict_qc_rejection,
    ),
    "streaming": (
        streams.stream_curate_wqp,
        streams.stream_curate_buzzards,
        streams.stream_ridoh_daily_means,
        streams.stream_station_summary,
        streams.stream_distinct_results,
        streams.stream_gauge_revisions,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}
