-- needs: price_groups
SELECT * FROM price_groups
