-- The distance from each of spots(x, y, reach) to the land of each of shapes within its reach.
-- Land is what a polygon's rings enclose an odd number of times, so doubled edges cancel.
with edges as materialized (
    select shape_id, polygon_no, ends[1][1] as ax, ends[1][2] as ay, ends[2][1] as bx,
           ends[2][2] as "by"
    from (select *, list_sort([[ax, ay], [bx, "by"]]) as ends from {{shape_edges}})
    where ends[1] <> ends[2]
    group by all
    having count(*) % 2 = 1
), boxes as (
    select shape_id, polygon_no, min(ax) as west, max(bx) as east,
           min(least(ay, "by")) as south, max(greatest(ay, "by")) as north
    from edges group by all
), candidates as materialized (
    select shape_id, polygon_no, x, y, reach
    from (select distinct x, y, reach from spots) join boxes
        on x + reach >= west and x - reach <= east and y + reach >= south and y - reach <= north
), measured as (
    select shape_id, polygon_no, x, y, reach, bx - ax as dx, "by" - ay as dy,
           greatest(0, least(1, ((x - ax) * dx + (y - ay) * dy) / (dx * dx + dy * dy))) as t,
           x - ax - t * dx as gap_x, y - ay - t * dy as gap_y,
           (ay > y) <> ("by" > y) and x < ax + (y - ay) * dx / dy as crosses
    from candidates join edges using (shape_id, polygon_no)
), per_polygon as (
    select shape_id, x, y, reach,
           if(count(*) filter (crosses) % 2 = 1, 0, sqrt(min(gap_x * gap_x + gap_y * gap_y))) as gap
    from measured group by shape_id, polygon_no, x, y, reach
)
select shape_id, x, y, min(gap) as distance_m from per_polygon where gap <= reach group by all
