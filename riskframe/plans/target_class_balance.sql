-- Applications per label value with their share of all rows and their rank, largest class first.
SELECT CAST(TARGET AS INTEGER) AS TARGET,
       CAST(count(*) AS BIGINT) AS applications,
       count(*) / sum(count(*)) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count(*) DESC, TARGET) AS INTEGER) AS rank
FROM application
GROUP BY TARGET
