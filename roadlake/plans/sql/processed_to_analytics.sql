WITH {{latest_run}}, {{summary_of}}
SELECT * FROM summary
