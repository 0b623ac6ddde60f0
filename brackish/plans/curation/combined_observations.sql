SELECT * FROM curate_wqp
UNION ALL SELECT * FROM curate_chesapeake
UNION ALL SELECT * FROM curate_buzzards
UNION ALL SELECT * FROM curate_ridoh
