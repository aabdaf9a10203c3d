-- uses: screened_records
WITH delivered AS (
    SELECT grupo, snapshot_date, count(DISTINCT file_name) AS files, count(*) FILTER (reason IS NULL) AS loadable,
           count(*) FILTER (reason <> 'blank') AS refused, refused / nullif(refused + loadable, 0) AS refused_share
    FROM screened_records WHERE reason IS DISTINCT FROM 'unknown_group' GROUP BY grupo, snapshot_date
), deliveries AS (
    SELECT grupo, snapshot_date, coalesce(files, 0) AS files, coalesce(loadable, 0) AS loadable,
           coalesce(refused, 0) AS refused, refused_share
    FROM (SELECT grupo, min(snapshot_date) AS first_date FROM delivered GROUP BY grupo) AS known_groups
    JOIN (SELECT DISTINCT snapshot_date FROM delivered) AS snapshots ON snapshot_date >= first_date
    LEFT JOIN delivered USING (grupo, snapshot_date)
)
SELECT this.*, earlier.snapshot_date AS previous_date,
       (this.loadable - earlier.loadable) / nullif(earlier.loadable, 0) AS growth,
       coalesce(growth < -0.05 OR this.refused_share - earlier.refused_share > 0.05, false) AS is_suspicious
FROM deliveries AS this
ASOF LEFT JOIN deliveries AS earlier ON this.grupo = earlier.grupo AND this.snapshot_date > earlier.snapshot_date
