"""Query name to the library job that computes it, for the SQL comparisons."""

from growthlens.plans import attribution, funnels, kpis, loads, reports
from growthlens.streaming import upkeep

JOBS = {
    "load_funnel_stages": loads.run_load_funnel_stages,
    "load_staff_calendars": loads.run_load_staff_calendars,
    "load_contacts": loads.run_load_contacts,
    "load_opportunities": loads.run_load_opportunities,
    "load_appointments": loads.run_load_appointments,
    "load_submissions": loads.run_load_submissions,
    "load_conversations": loads.run_load_conversations,
    "load_stage_events": loads.run_load_stage_events,
    "load_payments": loads.run_load_payments,
    "load_ad_insights": loads.run_load_ad_insights,
    "load_web_reports": loads.run_load_web_reports,
    "segment_region": attribution.run_segment_region,
    "lead_cohort": attribution.run_lead_cohort,
    "latest_source": attribution.run_latest_source,
    "latest_source_changes": attribution.run_latest_source_changes,
    "source_change_counts": attribution.run_source_change_counts,
    "latest_utm": attribution.run_latest_utm,
    "contact_channel": attribution.run_contact_channel,
    "conversions": attribution.run_conversions,
    "campaign_accounts": attribution.run_campaign_accounts,
    "daily_kpis": kpis.run_daily_kpis,
    "stream_daily_kpis": upkeep.run_stream_daily_kpis,
    "kpi_by_period": kpis.run_kpi_by_period,
    "kpi_period_comparison": kpis.run_kpi_period_comparison,
    "revenue_daily": kpis.run_revenue_daily,
    "revenue_by_source": kpis.run_revenue_by_source,
    "revenue_by_service": kpis.run_revenue_by_service,
    "ad_performance": kpis.run_ad_performance,
    "ad_cards": kpis.run_ad_cards,
    "crm_cards": kpis.run_crm_cards,
    "campaign_outcomes": kpis.run_campaign_outcomes,
    "opportunity_breakdown": kpis.run_opportunity_breakdown,
    "outcomes_by_office": kpis.run_outcomes_by_office,
    "stage_timeline": funnels.run_stage_timeline,
    "stage_at_message": funnels.run_stage_at_message,
    "milestone_funnel": funnels.run_milestone_funnel,
    "stage_funnel": funnels.run_stage_funnel,
    "lead_journey": funnels.run_lead_journey,
    "journey_velocity": funnels.run_journey_velocity,
    "stage_dwell": funnels.run_stage_dwell,
    "funnel_progress": funnels.run_funnel_progress,
    "opportunity_origin": funnels.run_opportunity_origin,
    "entry_cohort_funnel": funnels.run_entry_cohort_funnel,
    "period_trend": reports.run_period_trend,
    "campaign_actions": reports.run_campaign_actions,
    "goal_progress": reports.run_goal_progress,
    "conversions_by_counsellor": reports.run_conversions_by_counsellor,
    "lead_forecast": reports.run_lead_forecast,
    "furthest_stages": funnels.run_furthest_stages,
    "load_search_ads": loads.run_load_search_ads,
}
