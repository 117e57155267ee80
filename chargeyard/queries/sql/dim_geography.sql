SELECT DISTINCT
    md5(concat_ws('|',
        concat_ws(':', strlen(city), city),
        concat_ws(':', strlen(state), state),
        concat_ws(':', strlen(zip_code), zip_code),
        concat_ws(':', strlen(grid_region), grid_region),
        concat_ws(':', strlen(utility_zone), utility_zone)
    )) AS geo_key,
    city, state, zip_code, grid_region, utility_zone
FROM station_metadata
