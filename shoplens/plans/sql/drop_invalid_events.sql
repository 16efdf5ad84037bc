SELECT log_partition, count(*) AS records, count(*) FILTER (WHERE valid) AS valid,
       count(*) FILTER (WHERE NOT valid) AS dropped, sum(n) - count(*) AS duplicate_rows
FROM (SELECT log_partition, log_offset, count(*) AS n, bool_or(decode_error IS NULL) AS valid
      FROM ev_decoded GROUP BY log_partition, log_offset)
GROUP BY log_partition
