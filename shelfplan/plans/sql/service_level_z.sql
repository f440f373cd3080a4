-- needs: service_levels
SELECT * FROM service_levels
