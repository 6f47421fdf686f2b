-- A city's stations from dirtiest to cleanest in each season. Ranks are worked out on the
-- distinct rounded means, so that no task has to sort all the stations of a large city.
-- Both uses of `means` need the same count and sum, in the same order, so they share one scan.
WITH means AS (
    SELECT city, season, station_id,
           count(pm25_ugm3) AS n_obs,
           rounded(if(count(pm25_ugm3) > 0, sum(pm25_ugm3) / count(pm25_ugm3), NULL), 1) AS pm25_mean
    FROM season_readings
    GROUP BY city, season, station_id
),
ranks AS (
    SELECT city, season, pm25_mean,
           sum(count(*)) OVER (PARTITION BY city, season ORDER BY pm25_mean DESC NULLS LAST)
               - count(*) + 1 AS rank
    FROM means
    GROUP BY city, season, pm25_mean
)
SELECT means.*, int(rank) AS rank_dirtiest
FROM means
JOIN ranks ON means.city = ranks.city AND means.season = ranks.season AND means.pm25_mean <=> ranks.pm25_mean
