"""Every named job of the library, by name.

``JOBS[name](spark, base_dir)`` returns the job's result DataFrame; the
command line (``python -m pricewell``) runs a job by name and writes it out.
"""

from __future__ import annotations

from pricewell.plans import (account_jobs, cost_jobs, elasticity_jobs, margin_jobs,
                             market_jobs, model_jobs, ops_jobs, outlook_jobs, pricing_jobs, report_jobs,
                             stream_jobs)

JOBS = {
    "load_order_lines": margin_jobs.load_order_lines_result,
    "merge_order_lines": margin_jobs.merge_order_lines,
    "refresh_margin_mart": margin_jobs.refresh_margin_mart,
    "compare_regions": margin_jobs.compare_regions,
    "margin_summary": margin_jobs.margin_summary,
    "margin_by_status": margin_jobs.margin_by_status,
    "price_cost_spread": margin_jobs.price_cost_spread,
    "margin_waterfall": margin_jobs.margin_waterfall,
    "margin_by_dimension": margin_jobs.margin_by_dimension,
    "margin_by_segment": margin_jobs.margin_by_segment,
    "margin_leakage": margin_jobs.margin_leakage,
    "price_history": margin_jobs.price_history,
    "deal_exceptions": margin_jobs.deal_exceptions,
    "top_products": margin_jobs.top_products,
    "purchase_history": margin_jobs.purchase_history,
    "daily_sales": margin_jobs.daily_sales,
    "weekly_demand": margin_jobs.weekly_demand,
    "market_trends": market_jobs.market_trends,
    "feedstock_alerts": market_jobs.feedstock_alerts,
    "unified_price_series": market_jobs.unified_price_series,
    "select_series": market_jobs.select_series,
    "monthly_indicators": market_jobs.monthly_indicators,
    "indicator_yoy": market_jobs.indicator_yoy,
    "indicator_spreads": market_jobs.indicator_spreads,
    "driver_momentum": market_jobs.driver_momentum,
    "margins_with_market": market_jobs.margins_with_market,
    "enriched_margin_summary": market_jobs.enriched_margin_summary,
    "demand_driver_lags": market_jobs.demand_driver_lags,
    "merge_price_sources": market_jobs.merge_price_sources,
    "refresh_cost_to_serve": cost_jobs.refresh_cost_to_serve,
    "product_variable_cost": cost_jobs.product_variable_cost,
    "cost_breakdown": cost_jobs.cost_breakdown,
    "refresh_price_guidance": cost_jobs.refresh_price_guidance,
    "recommended_price": cost_jobs.recommended_price,
    "active_contract_lookup": cost_jobs.active_contract_lookup,
    "contract_price_check": cost_jobs.contract_price_check,
    "price_quotes": cost_jobs.price_quotes,
    "refresh_inventory_health": cost_jobs.refresh_inventory_health,
    "inventory_metrics": cost_jobs.inventory_metrics,
    "inventory_at_risk": cost_jobs.inventory_at_risk,
    "run_costs": cost_jobs.run_costs,
    "carbon_intensity": cost_jobs.carbon_intensity,
    "plant_cost_rollup": cost_jobs.plant_cost_rollup,
    "realized_pass_through": cost_jobs.realized_pass_through,
    "market_index": market_jobs.market_index_result,
    "ingest_market_feed": stream_jobs.ingest_market_feed,
    "refresh_search_index": stream_jobs.refresh_search_index,
    "load_reference_tables": ops_jobs.load_reference_tables,
    "row_count_audit": ops_jobs.row_count_audit,
    "metric_query": ops_jobs.metric_query,
    "build_training_data": model_jobs.build_training_data,
    "family_panel": model_jobs.family_panel,
    "portfolio_baseline": model_jobs.portfolio_baseline,
    "dataset_overview": model_jobs.dataset_overview,
    "missing_profile": model_jobs.missing_profile,
    "describe_numeric": model_jobs.describe_numeric,
    "group_distribution": model_jobs.group_distribution,
    "family_price_trend": model_jobs.family_price_trend,
    "correlation_matrix": model_jobs.correlation_matrix,
    "pearson_test": model_jobs.pearson_test,
    "sample_rows": model_jobs.sample_rows,
    "temporal_split": model_jobs.temporal_split,
    "cross_price_features": model_jobs.cross_price_features,
    "family_price_pivot": model_jobs.family_price_pivot,
    "demand_trendline": model_jobs.demand_trendline,
    "estimate_own_elasticity": elasticity_jobs.estimate_own_elasticity,
    "estimate_cross_elasticity": elasticity_jobs.estimate_cross_elasticity,
    "demand_model_comparison": elasticity_jobs.demand_model_comparison,
    "instrumented_elasticity": elasticity_jobs.instrumented_elasticity,
    "breusch_pagan": elasticity_jobs.breusch_pagan,
    "model_diagnostics": elasticity_jobs.model_diagnostics,
    "classify_elasticity": elasticity_jobs.classify_elasticity,
    "regional_elasticity": elasticity_jobs.regional_elasticity,
    "model_metadata": elasticity_jobs.model_metadata,
    "top_substitutes": elasticity_jobs.top_substitutes,
    "evaluate_price_scenarios": pricing_jobs.evaluate_price_scenarios,
    "optimize_portfolio_prices": pricing_jobs.optimize_portfolio_prices,
    "constraint_sensitivity": pricing_jobs.constraint_sensitivity,
    "scenario_summary": pricing_jobs.scenario_summary,
    "response_curves": pricing_jobs.response_curves,
    "profit_surface": pricing_jobs.profit_surface,
    "pareto_frontier": pricing_jobs.pareto_frontier,
    "pass_through": pricing_jobs.pass_through,
    "margin_at_risk": pricing_jobs.margin_at_risk,
    "price_recommendations": pricing_jobs.price_recommendations,
    "lagged_correlation": ops_jobs.lagged_correlation,
    "inventory_positioning": ops_jobs.inventory_positioning,
    "forecast_demand": ops_jobs.forecast_demand,
    "forecast_accuracy": ops_jobs.forecast_accuracy,
    "demand_drivers": ops_jobs.demand_drivers,
    "demand_outlook": outlook_jobs.demand_outlook,
    "outlook_by_model": outlook_jobs.outlook_by_model,
    "recent_reports": report_jobs.recent_reports,
    "report_coverage": report_jobs.report_coverage,
    "pick_lists": report_jobs.pick_lists,
    "search_reports": report_jobs.search_reports,
    "vector_search": report_jobs.vector_search,
    "filtered_vector_search": report_jobs.filtered_vector_search,
    "supply_briefing": report_jobs.supply_briefing,
    "recent_index_prices": market_jobs.recent_index_prices,
    "optimization_impact": pricing_jobs.optimization_impact,
    "contract_leakage": cost_jobs.contract_leakage,
    "asof_margin_mart": margin_jobs.asof_margin_mart,
    "blended_cost_to_serve": cost_jobs.blended_cost_to_serve,
    "site_capacity_utilization": cost_jobs.site_capacity_utilization,
    "elasticity_matrix": elasticity_jobs.elasticity_matrix,
    "customer_price_realization": account_jobs.customer_price_realization,
    "contract_renewals": account_jobs.contract_renewals,
    "price_volume_mix": account_jobs.price_volume_mix,
    "carbon_trace": account_jobs.carbon_trace,
}
