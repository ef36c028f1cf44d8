-- Raw worker rows fitted to the stored history schema.
SELECT * EXCLUDE (Job_Code_Canada) REPLACE (
    CAST(Is_Manager AS VARCHAR) AS Is_Manager,
    CAST(CAST(trunc(Full_Time_Equivalent_Percentage) AS INTEGER) AS VARCHAR) AS Full_Time_Equivalent_Percentage)
FROM worker_snapshots
