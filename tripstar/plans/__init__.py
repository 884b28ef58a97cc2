"""Query plans over the star schema: reports, dashboard datasets, drill-downs, loads."""
