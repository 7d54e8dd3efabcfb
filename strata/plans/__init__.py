"""Table and layer jobs: silver cleansing, gold star schema, reports and checks."""
