from sidewise.cli import main

main()
