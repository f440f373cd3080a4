-- needs: grouping
SELECT * FROM grouping
