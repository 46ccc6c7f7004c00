SELECT d.driverId, d.nationality, i.iso3
FROM c_drivers d LEFT JOIN iso_codes i ON d.nationality = i.nationality
