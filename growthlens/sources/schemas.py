"""Declared schemas of the landed feeds (Spark DDL), so JSON pulls are read
without inference and every nested field has a fixed type."""

from __future__ import annotations

from pyspark.sql import types as T

PAYMENT_STRUCT = "struct<amountPaid:string, amount_paid:string, totalAmount:string, amount:string>"

FEED_SCHEMAS: dict[str, str] = {
    "crm_pipelines": "pipeline_id string, name string, stages array<struct<stage_id:string, name:string>>",
    "crm_calendars": (
        "calendar_id string, name string, is_active boolean, team_members array<struct<user_id:string, name:string, "
        "first_name:string, last_name:string, email:string, deleted:boolean>>"
    ),
    "crm_contacts": (
        "contact_id string, contact_name string, email string, phone string, date_added timestamp_ntz, "
        "date_updated timestamp_ntz, source string, assigned_to string, country string, city string, tags array<string>, "
        "custom_fields array<struct<field_key:string, value:string>>, attributions array<struct<utm_session_source:string, "
        "source:string, medium:string, utm_medium:string, form_name:string, utm_campaign:string, campaign:string>>, "
        "landed_at timestamp_ntz"
    ),
    "crm_opportunities": (
        "opportunity_id string, contact_id string, name string, pipeline_id string, stage_id string, status string, "
        "monetary_value double, assigned_to string, source string, lost_reason string, days bigint, created_at timestamp_ntz, "
        "updated_at timestamp_ntz, last_stage_change_at timestamp_ntz, last_status_change_at timestamp_ntz, country string, "
        "city string, followers array<string>, contact struct<country:string, city:string>, landed_at timestamp_ntz"
    ),
    "crm_appointments": (
        "appointment_id string, contact_id string, calendar_id string, appointment_status string, start_time timestamp_ntz, "
        f"end_time timestamp_ntz, date_added timestamp_ntz, title string, payment_details {PAYMENT_STRUCT}, "
        f"payment {PAYMENT_STRUCT}, meta_payment {PAYMENT_STRUCT}, landed_at timestamp_ntz"
    ),
    "crm_submissions": (
        "submission_id string, kind string, contact_id string, form_id string, form_name string, survey_id string, "
        "survey_name string, email string, created_at timestamp_ntz, others struct<product_type:string, "
        "facebook_form_name:string, last_attribution_source:struct<session_source:string, campaign:string, "
        "utm_content:string, form_name:string>, event_data:struct<parent_name:string, source:string, referrer:string, "
        "page_url:string>>, landed_at timestamp_ntz"
    ),
    "crm_conversations": (
        "conversation_id string, contact_id string, type string, last_message_type string, last_message_date string, "
        "date_added string, landed_at timestamp_ntz"
    ),
    "crm_messages": (
        "message_id string, conversation_id string, contact_id string, user_id string, message_type string, direction string, "
        "body string, date_added timestamp_ntz, activity struct<data:struct<id:string, pipeline:string, "
        "stage:struct<old_stage_name:string, new_stage_name:string>>>, landed_at timestamp_ntz"
    ),
    "crm_payments": (
        "payment_id string, contact_id string, contact_email string, amount double, amount_refunded double, currency string, "
        "status string, entity_type string, entity_source_name string, payment_provider string, description string, "
        "created_at timestamp_ntz, fulfilled_at timestamp_ntz, landed_at timestamp_ntz"
    ),
    "ad_insights": (
        "account_id bigint, campaign_id bigint, campaign_name string, objective string, effective_status string, "
        "date_start string, country string, spend string, impressions string, reach string, frequency string, clicks string, "
        "inline_link_clicks string, ctr string, cpc string, cpm string, actions array<struct<action_type:string, value:string>>, "
        "video_thruplay_watched_actions array<struct<value:string>>, landed_at timestamp_ntz"
    ),
    "ad_leads": (
        "lead_id bigint, created_time timestamp_ntz, ad_id bigint, form_id bigint, campaign_id bigint, "
        "field_data array<struct<name:string, values:array<string>>>, landed_at timestamp_ntz"
    ),
    "web_reports": (
        "property_id string, report string, date string, dimensions struct<session_source:string, session_medium:string, "
        "country:string, city:string, page_path:string, event_name:string, dimension_name:string, dimension_value:string>, "
        "metrics struct<sessions:bigint, engaged_sessions:bigint, total_users:bigint, active_users:bigint, new_users:bigint, "
        "page_views:bigint, key_events:bigint, event_count:bigint, bounce_rate:double, avg_session_duration:double, "
        "clicks:bigint, impressions:bigint, ctr:double, position:double>, landed_at timestamp_ntz"
    ),
}


def feed_schema(feed: str) -> T.StructType:
    """The declared schema of a feed as a StructType."""
    return T._parse_datatype_string(FEED_SCHEMAS[feed])
