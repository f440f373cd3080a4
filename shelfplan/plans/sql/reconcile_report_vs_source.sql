-- needs: reconcile
SELECT * FROM reconcile
