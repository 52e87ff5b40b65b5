SELECT site_id, site, if(lon IS NULL, NULL, lat) AS latitude, if(lat IS NULL, NULL, lon) AS longitude, region,
       coalesce(cluster_no, 0) AS cluster_no, coalesce(capacity_dc, 0) AS capacity_dc,
       coalesce(dim_grid_capacity, 0) AS grid_capacity
FROM (
    SELECT *, regexp_extract(coordinates, '^ *\( *(-?\d+(?:\.\d+)?) *, *(-?\d+(?:\.\d+)?) *\) *$', ['a', 'b']) AS pair,
           try_cast(pair['a'] AS DECIMAL(9,6)) AS lat, try_cast(pair['b'] AS DECIMAL(9,6)) AS lon
    FROM sites
)
