"""Jobs over the warehouse: loads, cohorts and attribution, KPIs, funnels,
staff capacity, web and search, reports, data quality."""
