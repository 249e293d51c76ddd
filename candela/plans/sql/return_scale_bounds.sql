-- needs: average_return
SELECT -coalesce(nullif(max(abs(avg_return)), 0), 1.0) AS scale_min,
       coalesce(nullif(max(abs(avg_return)), 0), 1.0) AS scale_max
FROM average_return
