SELECT 'Water Discharge Facilities' AS layer, latitude AS lat, longitude AS long,
       concat_ws(' ',
           '<br>PGM System ID: ', coalesce(pgm_sys_id, 'NA'),
           '<br>Primary Name: ', primary_name,
           '<br>Address: ', coalesce(location_address, 'NA'),
           '<br>More Information: <a href = ', coalesce(facility_url, 'NA'), '> Link </a>'
       ) AS popup,
       false AS visible
FROM wastewater_facilities
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
