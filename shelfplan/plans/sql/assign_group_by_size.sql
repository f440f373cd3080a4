-- needs: size_groups
SELECT * FROM size_groups
