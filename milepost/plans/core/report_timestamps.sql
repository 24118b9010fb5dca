-- Report times as timestamps, within the years 1 to 9999.
SELECT seq, "time",
       CASE WHEN "time" BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp("time" * 1000000) END AS event_time
FROM reports
