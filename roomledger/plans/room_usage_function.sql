-- Daily rooms used and free per hotel between two dates, both included.
-- The body is the same sweep as the DataFrame job: +rooms on the first day
-- of each clipped stay, -rooms on the day after its last, pre-aggregated on
-- (hotelId, date), then a running sum over each hotel's days.
-- {hotels} and {bookings} are the names of the views it reads.
CREATE OR REPLACE TEMPORARY FUNCTION {name}(startDate DATE, endDate DATE)
RETURNS TABLE (hotelId BIGINT, hotelname STRING, country STRING, date DATE,
               usedRooms INT, freeRooms INT)
RETURN
WITH stays AS (
  SELECT hotelId, greatest(checkin, startDate) AS first,
         date_add(least(checkout, endDate), 1) AS after, rooms
  FROM {bookings} WHERE checkout >= startDate AND checkin <= endDate),
deltas AS (
  SELECT hotelId, e.date, sum(e.delta) AS delta
  FROM stays LATERAL VIEW explode(array(
         named_struct('date', first, 'delta', CAST(rooms AS BIGINT)),
         named_struct('date', after, 'delta', -CAST(rooms AS BIGINT)))) t AS e
  WHERE e.date <= endDate
  GROUP BY hotelId, e.date),
days AS (
  SELECT explode(IF(startDate <= endDate, sequence(startDate, endDate), array())) AS date),
grid AS (
  SELECT h.hotelId, d.date, h.hotelname, h.country, h.totalRooms,
         CAST(0 AS BIGINT) AS delta, true AS isDay
  FROM {hotels} h CROSS JOIN days d
  UNION ALL
  SELECT hotelId, date, NULL, NULL, NULL, delta, false FROM deltas),
swept AS (
  SELECT *, sum(delta) OVER (PARTITION BY hotelId ORDER BY date
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS used
  FROM grid)
SELECT hotelId, hotelname, country, date, CAST(used AS INT), CAST(totalRooms - used AS INT)
FROM swept WHERE isDay
